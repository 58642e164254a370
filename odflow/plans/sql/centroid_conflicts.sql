WITH s AS (SELECT state_name, lat, lon, count(*) AS n FROM state_points GROUP BY ALL),
d AS (SELECT district_name, state_name, lat, lon, count(*) AS n FROM district_points GROUP BY ALL)
SELECT 'state' AS level, state_name AS name, state_name, count(*) AS n_points, CAST(sum(n) AS BIGINT) AS n_rows
FROM s GROUP BY state_name HAVING count(*) > 1
UNION ALL
SELECT 'district', district_name, state_name, count(*), CAST(sum(n) AS BIGINT)
FROM d GROUP BY district_name, state_name HAVING count(*) > 1
