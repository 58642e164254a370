WITH prepared AS (
  SELECT r.*, c.matched_district,
         coalesce(CAST(r.hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(r.mem_id AS VARCHAR), 'nan') AS unique_id
  FROM migration_records r
  LEFT JOIN district_crosswalk c
    ON r.state_code IS NOT DISTINCT FROM c.state_code AND r.district IS NOT DISTINCT FROM c.district
  WHERE r.mem_status IN ('Emigrated', 'Immigrated')
)
SELECT *,
  CASE mem_status WHEN 'Emigrated' THEN state WHEN 'Immigrated' THEN emigrated_immigrated_state END AS origin,
  CASE mem_status WHEN 'Emigrated' THEN emigrated_immigrated_state WHEN 'Immigrated' THEN state END AS destination,
  CASE mem_status WHEN 'Emigrated' THEN matched_district WHEN 'Immigrated' THEN emigrated_immigrated_district END AS origin_district,
  CASE mem_status WHEN 'Emigrated' THEN emigrated_immigrated_district WHEN 'Immigrated' THEN matched_district END AS destination_district
FROM prepared
