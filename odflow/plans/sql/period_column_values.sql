SELECT 'month_slot' AS column_name, CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value
FROM (SELECT DISTINCT month_slot AS v FROM migration_records WHERE month_slot IS NOT NULL ORDER BY v LIMIT 20)
