WITH matched AS (
  SELECT DISTINCT state_code, district FROM district_crosswalk WHERE matched_district IS NOT NULL
),
failures AS (
  SELECT 'status' AS check_name, mem_status AS value FROM migration_records
  WHERE mem_status IS NULL
     OR mem_status NOT IN ('Member of the household', 'Emigrated', 'Immigrated', 'Deceased', 'Not a member')
  UNION ALL
  SELECT 'month', month_slot FROM migration_records
  WHERE month_slot IS NOT NULL AND month_slot NOT IN ('', 'nan') AND NOT regexp_full_match(month_slot, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
  UNION ALL
  SELECT 'month_missing', month_slot FROM migration_records WHERE month_slot IS NULL OR month_slot IN ('', 'nan')
  UNION ALL
  SELECT 'member', NULL FROM migration_records WHERE mem_id IS NULL
  UNION ALL
  SELECT 'district', CAST(r.state_code AS VARCHAR) || ':' || r.district FROM migration_records r
  WHERE NOT EXISTS (
    SELECT 1 FROM matched m
    WHERE m.state_code IS NOT DISTINCT FROM r.state_code AND m.district IS NOT DISTINCT FROM r.district
  )
),
copies AS (SELECT *, count(*) AS n FROM migration_records GROUP BY ALL)
SELECT check_name AS "check", value, count(*) AS rows FROM failures GROUP BY check_name, value
UNION ALL
SELECT 'repeat', NULL, CAST(sum(n - 1) AS BIGINT) FROM copies WHERE n > 1 HAVING sum(n - 1) IS NOT NULL
