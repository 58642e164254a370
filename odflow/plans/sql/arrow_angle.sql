WITH flows AS (
  SELECT state AS origin, emigrated_immigrated_state AS destination,
         count(DISTINCT coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan')) AS count
  FROM migration_records
  WHERE mem_status = 'Emigrated' AND state IS NOT NULL AND emigrated_immigrated_state IS NOT NULL
  GROUP BY 1, 2
),
pts AS (
  SELECT state_name, min(lat) AS lat, min(lon) AS lon
  FROM (SELECT DISTINCT state_name, lat, lon FROM state_points)
  GROUP BY state_name
  HAVING count(*) = 1 AND min(lat) IS NOT NULL AND min(lon) IS NOT NULL
),
located AS (
  SELECT f.origin, f.destination, f.count, o.lat AS origin_lat, o.lon AS origin_lon,
         d.lat AS dest_lat, d.lon AS dest_lon
  FROM flows f
  LEFT JOIN pts o ON f.origin = o.state_name
  LEFT JOIN pts d ON f.destination = d.state_name
)
SELECT origin, destination, count, degrees(atan2(dest_lon - origin_lon, dest_lat - origin_lat)) AS angle
FROM located
WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL
