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
scaled AS (SELECT *, max(count) OVER () AS max_count FROM flows),
pts AS (
  SELECT district_name, state_name, min(lat) AS lat, min(lon) AS lon
  FROM (SELECT DISTINCT district_name, state_name, lat, lon FROM district_points)
  GROUP BY district_name, state_name
  HAVING count(*) = 1 AND min(lat) IS NOT NULL AND min(lon) IS NOT NULL
),
located AS (
  SELECT f.*, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon
  FROM scaled f
  LEFT JOIN pts o ON f.origin = o.district_name AND f.origin_state = o.state_name
  LEFT JOIN pts d ON f.destination = d.district_name AND f.destination_state = d.state_name
),
drawn AS (SELECT *, greatest(0.5, 8 * ln(1 + count) / ln(1 + max_count)) AS width FROM located WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL
  AND count > 0 AND NOT (origin_lat = dest_lat AND origin_lon = dest_lon))
SELECT origin, origin_state, destination, destination_state, count, width,
       origin_lat + CAST(0.8 AS DOUBLE) * (dest_lat - origin_lat) AS arrow_lat,
       origin_lon + CAST(0.8 AS DOUBLE) * (dest_lon - origin_lon) AS arrow_lon,
       least(12, greatest(4, 1.5 * width)) AS arrow_size,
       degrees(atan2(dest_lon - origin_lon, dest_lat - origin_lat)) AS arrow_angle
FROM drawn
