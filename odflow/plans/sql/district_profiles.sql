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
pts AS (
  SELECT district_name, state_name, min(lat) AS lat, min(lon) AS lon
  FROM (SELECT DISTINCT district_name, state_name, lat, lon FROM district_points)
  GROUP BY district_name, state_name
  HAVING count(*) = 1 AND min(lat) IS NOT NULL AND min(lon) IS NOT NULL
),
inc AS (
  SELECT destination AS district, destination_state AS state, CAST(sum(count) AS BIGINT) AS in_total,
         list(struct_pack(name := origin, state := origin_state, count := count) ORDER BY origin, origin_state) AS inflows
  FROM flows GROUP BY destination, destination_state
),
outg AS (
  SELECT origin AS district, origin_state AS state, CAST(sum(count) AS BIGINT) AS out_total,
         list(struct_pack(name := destination, state := destination_state, count := count)
              ORDER BY destination, destination_state) AS outflows
  FROM flows GROUP BY origin, origin_state
),
profiles AS (
  SELECT coalesce(i.district, o.district) AS district, coalesce(i.state, o.state) AS state,
         p.lat, p.lon, i.in_total, i.inflows, o.out_total, o.outflows
  FROM inc i FULL JOIN outg o ON i.district = o.district AND i.state = o.state
  JOIN pts p ON p.district_name = coalesce(i.district, o.district) AND p.state_name = coalesce(i.state, o.state)
)
SELECT * FROM profiles
