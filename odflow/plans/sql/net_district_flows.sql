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
),
inc AS (SELECT destination AS place, destination_state AS place_state, sum(count) AS t FROM flows GROUP BY 1, 2),
outg AS (SELECT origin AS place, origin_state AS place_state, sum(count) AS t FROM flows GROUP BY 1, 2)
SELECT coalesce(i.place, o.place) AS place, coalesce(i.place_state, o.place_state) AS place_state,
       CAST(coalesce(i.t, 0) AS BIGINT) AS in_total,
       CAST(coalesce(o.t, 0) AS BIGINT) AS out_total,
       CAST(coalesce(i.t, 0) - coalesce(o.t, 0) AS BIGINT) AS net
FROM inc i FULL JOIN outg o ON i.place = o.place AND i.place_state = o.place_state
