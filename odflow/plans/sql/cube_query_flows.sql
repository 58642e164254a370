WITH prepared AS (
  SELECT r.*, c.matched_district,
         coalesce(CAST(r.hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(r.mem_id AS VARCHAR), 'nan') AS unique_id
  FROM migration_records r
  LEFT JOIN district_crosswalk c
    ON r.state_code IS NOT DISTINCT FROM c.state_code AND r.district IS NOT DISTINCT FROM c.district
  WHERE r.mem_status IN ('Emigrated', 'Immigrated')
)
SELECT emigrated_immigrated_district AS origin, matched_district AS destination,
       emigrated_immigrated_state AS origin_state, state AS destination_state,
       count(DISTINCT unique_id) AS count
FROM prepared
WHERE mem_status = 'Immigrated' AND caste_category = 'Backward Class'
  AND emigration_immigration_reason = 'Employment'
  AND emigrated_immigrated_district IS NOT NULL AND matched_district IS NOT NULL
  AND emigrated_immigrated_state IS NOT NULL AND state IS NOT NULL
GROUP BY 1, 2, 3, 4
