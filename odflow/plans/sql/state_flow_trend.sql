WITH yearly AS (
  SELECT CAST(substr(month_slot, 5, 4) AS INTEGER) AS year, state AS origin,
         emigrated_immigrated_state AS destination,
         count(DISTINCT coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan')) AS count
  FROM migration_records
  WHERE mem_status = 'Emigrated' AND state IS NOT NULL AND emigrated_immigrated_state IS NOT NULL
    AND regexp_full_match(month_slot, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
  GROUP BY 1, 2, 3
)
SELECT origin, destination, year, count,
       lag(year) OVER (PARTITION BY origin, destination ORDER BY year) AS previous_year,
       lag(count) OVER (PARTITION BY origin, destination ORDER BY year) AS previous_count,
       count - lag(count) OVER (PARTITION BY origin, destination ORDER BY year) AS change
FROM yearly
