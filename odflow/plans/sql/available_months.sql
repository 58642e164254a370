SELECT month_slot, month, CAST(row_number() OVER (ORDER BY month, month_slot) AS INTEGER) AS position
FROM (SELECT DISTINCT month_slot, CASE WHEN regexp_full_match(month_slot, '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(month_slot, 1, 3))) > 0 THEN make_date(CAST(substr(month_slot, 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(month_slot, 1, 3))), 1) END AS month FROM migration_records WHERE regexp_full_match(month_slot, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}'))
