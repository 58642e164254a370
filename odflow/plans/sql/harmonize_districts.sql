SELECT r.*, c.matched_district
FROM migration_records r
LEFT JOIN district_crosswalk c
  ON r.state_code IS NOT DISTINCT FROM c.state_code AND r.district IS NOT DISTINCT FROM c.district
