WITH prepared AS (
  SELECT r.*, c.matched_district,
         coalesce(CAST(r.hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(r.mem_id AS VARCHAR), 'nan') AS unique_id
  FROM migration_records r
  LEFT JOIN district_crosswalk c
    ON r.state_code IS NOT DISTINCT FROM c.state_code AND r.district IS NOT DISTINCT FROM c.district
  WHERE r.mem_status IN ('Emigrated', 'Immigrated')
)
SELECT DISTINCT label, value FROM (
  SELECT 'caste_category' AS label, caste_category AS value FROM prepared
  UNION ALL SELECT 'caste', caste FROM prepared
  UNION ALL SELECT 'religion', religion FROM prepared
  UNION ALL SELECT 'emigration_immigration_reason', emigration_immigration_reason FROM prepared
)
WHERE value IS NOT NULL AND value NOT IN ('', 'nan')
