WITH prepared AS (
  SELECT s.*, c.matched_district, coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan') AS person
  FROM migration_records s LEFT JOIN district_crosswalk c
    ON s.state_code IS NOT DISTINCT FROM c.state_code AND s.district IS NOT DISTINCT FROM c.district
  WHERE s.mem_status IN ('Emigrated', 'Immigrated')
),
picks (by_category, by_caste, by_religion) AS (
  VALUES (false, false, false), (true, false, false), (true, true, false), (false, true, false), (false, false, true)
),
reasons (by_reason) AS (VALUES (false), (true)),
asked AS (
  SELECT mem_status AS direction,
    CASE WHEN by_category THEN caste_category END AS caste_category,
    CASE WHEN by_caste THEN caste END AS caste,
    CASE WHEN by_religion THEN religion END AS religion,
    CASE WHEN by_reason THEN emigration_immigration_reason END AS reason,
    state, matched_district, emigrated_immigrated_state AS away_state,
    emigrated_immigrated_district AS away_district, person
  FROM prepared, picks, reasons
  WHERE (NOT by_category OR coalesce(caste_category, '') NOT IN ('', 'nan'))
    AND (NOT by_caste OR coalesce(caste, '') NOT IN ('', 'nan'))
    AND (NOT by_religion OR coalesce(religion, '') NOT IN ('', 'nan'))
    AND (NOT by_reason OR coalesce(emigration_immigration_reason, '') NOT IN ('', 'nan'))
),
flows AS (
  SELECT direction, 'state' AS level, caste_category, caste, religion, reason, count(DISTINCT person) AS n
  FROM asked WHERE state IS NOT NULL AND away_state IS NOT NULL
  GROUP BY direction, caste_category, caste, religion, reason, state, away_state
  UNION ALL
  SELECT direction, 'district', caste_category, caste, religion, reason, count(DISTINCT person)
  FROM asked
  WHERE state IS NOT NULL AND away_state IS NOT NULL AND matched_district IS NOT NULL AND away_district IS NOT NULL
  GROUP BY direction, caste_category, caste, religion, reason, state, away_state, matched_district, away_district
),
requests AS (
  SELECT DISTINCT direction, level, caste_category, caste, religion, reason
  FROM asked, (VALUES ('state'), ('district')) AS levels (level)
)
SELECT r.direction, r.level, r.caste_category, r.caste, r.religion, r.reason,
  CAST(coalesce(sum(f.n), 0) AS BIGINT) AS total_migrants, count(f.n) AS num_flows
FROM requests r LEFT JOIN flows f
  ON f.direction = r.direction AND f.level = r.level
  AND f.caste_category IS NOT DISTINCT FROM r.caste_category AND f.caste IS NOT DISTINCT FROM r.caste
  AND f.religion IS NOT DISTINCT FROM r.religion AND f.reason IS NOT DISTINCT FROM r.reason
GROUP BY ALL
