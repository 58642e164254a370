WITH prepared AS (
  SELECT r.*, c.matched_district,
         coalesce(CAST(r.hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(r.mem_id AS VARCHAR), 'nan') AS unique_id
  FROM migration_records r
  LEFT JOIN district_crosswalk c
    ON r.state_code IS NOT DISTINCT FROM c.state_code AND r.district IS NOT DISTINCT FROM c.district
  WHERE r.mem_status IN ('Emigrated', 'Immigrated')
),
moves AS (
  SELECT mem_status AS direction,
         CASE mem_status WHEN 'Emigrated' THEN state ELSE emigrated_immigrated_state END AS origin,
         CASE mem_status WHEN 'Emigrated' THEN emigrated_immigrated_state ELSE state END AS destination,
         CASE mem_status WHEN 'Emigrated' THEN matched_district ELSE emigrated_immigrated_district END AS origin_district,
         CASE mem_status WHEN 'Emigrated' THEN emigrated_immigrated_district ELSE matched_district END AS destination_district,
         caste_category, caste, religion, emigration_immigration_reason AS reason, unique_id
  FROM prepared
)
SELECT direction, 'state' AS level, 0 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, CAST(NULL AS VARCHAR) AS caste, CAST(NULL AS VARCHAR) AS religion, CAST(NULL AS VARCHAR) AS reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, origin, destination
UNION ALL
SELECT direction, 'state' AS level, 1 AS grouping_set, caste_category, CAST(NULL AS VARCHAR) AS caste, CAST(NULL AS VARCHAR) AS religion, CAST(NULL AS VARCHAR) AS reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste_category, origin, destination
UNION ALL
SELECT direction, 'state' AS level, 2 AS grouping_set, caste_category, caste, CAST(NULL AS VARCHAR) AS religion, CAST(NULL AS VARCHAR) AS reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste_category, caste, origin, destination
UNION ALL
SELECT direction, 'state' AS level, 3 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, caste, CAST(NULL AS VARCHAR) AS religion, CAST(NULL AS VARCHAR) AS reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste, origin, destination
UNION ALL
SELECT direction, 'state' AS level, 4 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, CAST(NULL AS VARCHAR) AS caste, religion, CAST(NULL AS VARCHAR) AS reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, religion, origin, destination
UNION ALL
SELECT direction, 'state' AS level, 5 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, CAST(NULL AS VARCHAR) AS caste, CAST(NULL AS VARCHAR) AS religion, reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, reason, origin, destination
UNION ALL
SELECT direction, 'state' AS level, 6 AS grouping_set, caste_category, CAST(NULL AS VARCHAR) AS caste, CAST(NULL AS VARCHAR) AS religion, reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste_category, reason, origin, destination
UNION ALL
SELECT direction, 'state' AS level, 7 AS grouping_set, caste_category, caste, CAST(NULL AS VARCHAR) AS religion, reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste_category, caste, reason, origin, destination
UNION ALL
SELECT direction, 'state' AS level, 8 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, caste, CAST(NULL AS VARCHAR) AS religion, reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste, reason, origin, destination
UNION ALL
SELECT direction, 'state' AS level, 9 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, CAST(NULL AS VARCHAR) AS caste, religion, reason, origin, destination, CAST(NULL AS VARCHAR) AS origin_state, CAST(NULL AS VARCHAR) AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, religion, reason, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 0 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, CAST(NULL AS VARCHAR) AS caste, CAST(NULL AS VARCHAR) AS religion, CAST(NULL AS VARCHAR) AS reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, origin_district, destination_district, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 1 AS grouping_set, caste_category, CAST(NULL AS VARCHAR) AS caste, CAST(NULL AS VARCHAR) AS religion, CAST(NULL AS VARCHAR) AS reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste_category, origin_district, destination_district, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 2 AS grouping_set, caste_category, caste, CAST(NULL AS VARCHAR) AS religion, CAST(NULL AS VARCHAR) AS reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste_category, caste, origin_district, destination_district, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 3 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, caste, CAST(NULL AS VARCHAR) AS religion, CAST(NULL AS VARCHAR) AS reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste, origin_district, destination_district, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 4 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, CAST(NULL AS VARCHAR) AS caste, religion, CAST(NULL AS VARCHAR) AS reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, religion, origin_district, destination_district, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 5 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, CAST(NULL AS VARCHAR) AS caste, CAST(NULL AS VARCHAR) AS religion, reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, reason, origin_district, destination_district, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 6 AS grouping_set, caste_category, CAST(NULL AS VARCHAR) AS caste, CAST(NULL AS VARCHAR) AS religion, reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste_category, reason, origin_district, destination_district, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 7 AS grouping_set, caste_category, caste, CAST(NULL AS VARCHAR) AS religion, reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste_category, caste, reason, origin_district, destination_district, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 8 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, caste, CAST(NULL AS VARCHAR) AS religion, reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, caste, reason, origin_district, destination_district, origin, destination
UNION ALL
SELECT direction, 'district' AS level, 9 AS grouping_set, CAST(NULL AS VARCHAR) AS caste_category, CAST(NULL AS VARCHAR) AS caste, religion, reason, origin_district AS origin, destination_district AS destination, origin AS origin_state, destination AS destination_state, count(DISTINCT unique_id) AS count
FROM moves WHERE origin_district IS NOT NULL AND destination_district IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY direction, religion, reason, origin_district, destination_district, origin, destination
