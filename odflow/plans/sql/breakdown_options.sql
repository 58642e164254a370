WITH prepared AS (
  SELECT r.*, c.matched_district,
         coalesce(CAST(r.hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(r.mem_id AS VARCHAR), 'nan') AS unique_id
  FROM migration_records r
  LEFT JOIN district_crosswalk c
    ON r.state_code IS NOT DISTINCT FROM c.state_code AND r.district IS NOT DISTINCT FROM c.district
  WHERE r.mem_status IN ('Emigrated', 'Immigrated')
)
SELECT value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT religion AS value FROM prepared WHERE mem_status = 'Emigrated')
WHERE value IS NOT NULL AND value NOT IN ('', 'nan')
