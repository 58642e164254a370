WITH people AS (
  SELECT state, mem_status, caste_category, caste, religion,
         coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan') AS person
  FROM migration_records
),
grouped AS (
  SELECT state, 'overall' AS breakdown, CAST(NULL AS VARCHAR) AS value, person, mem_status FROM people
  UNION ALL
  SELECT state, 'caste_category', caste_category, person, mem_status FROM people WHERE caste_category NOT IN ('', 'nan')
  UNION ALL
  SELECT state, 'caste', caste, person, mem_status FROM people WHERE caste NOT IN ('', 'nan')
  UNION ALL
  SELECT state, 'religion', religion, person, mem_status FROM people WHERE religion NOT IN ('', 'nan')
),
rates AS (
  SELECT state, breakdown, value, count(DISTINCT person) AS people,
         count(DISTINCT CASE WHEN mem_status = 'Emigrated' THEN person END) AS emigrants
  FROM grouped
  GROUP BY state, breakdown, value
)
SELECT r.state, r.breakdown, r.value, r.people, r.emigrants, r.emigrants / r.people AS rate,
       (r.emigrants / r.people) / nullif(o.emigrants / o.people, 0) AS relative
FROM rates r
JOIN rates o ON o.breakdown = 'overall' AND r.state IS NOT DISTINCT FROM o.state
