WITH prepared AS (
  SELECT r.*, c.matched_district,
         coalesce(CAST(r.hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(r.mem_id AS VARCHAR), 'nan') AS unique_id
  FROM migration_records r
  LEFT JOIN district_crosswalk c
    ON r.state_code IS NOT DISTINCT FROM c.state_code AND r.district IS NOT DISTINCT FROM c.district
  WHERE r.mem_status IN ('Emigrated', 'Immigrated')
),
flows AS (
  SELECT matched_district AS origin, state AS origin_state,
         emigrated_immigrated_district AS destination, emigrated_immigrated_state AS destination_state,
         count(DISTINCT unique_id) AS count
  FROM prepared
  WHERE mem_status = 'Emigrated' AND matched_district IS NOT NULL AND state IS NOT NULL
    AND emigrated_immigrated_district IS NOT NULL AND emigrated_immigrated_state IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT destination, destination_state, CAST(sum(count) AS BIGINT) AS total_migrants,
       list(struct_pack(name := origin, state := origin_state, count := count)
            ORDER BY origin, origin_state) AS origins
FROM flows GROUP BY destination, destination_state
