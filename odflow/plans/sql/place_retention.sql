WITH dated AS (
  SELECT *, CAST(substr(month_slot, 5, 4) AS INTEGER) AS year, coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan') AS person
  FROM migration_records
  WHERE regexp_full_match(month_slot, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
),
emigrants AS (
  SELECT 'state' AS level, state, state AS place, year, person FROM dated WHERE mem_status = 'Emigrated'
  UNION
  SELECT 'district', d.state, c.matched_district, d.year, d.person
  FROM dated d JOIN district_crosswalk c ON d.state_code = c.state_code AND d.district = c.district
  WHERE d.mem_status = 'Emigrated' AND c.matched_district IS NOT NULL
)
SELECT b.level, b.state, b.place, b.year + 1 AS year, count(*) AS previous, count(n.person) AS again,
  count(n.person) / CAST(count(*) AS DOUBLE) AS share
FROM emigrants b LEFT JOIN emigrants n
  ON n.level = b.level AND n.state = b.state AND n.place = b.place AND n.person = b.person AND n.year = b.year + 1
WHERE b.year + 1 IN (SELECT year FROM dated)
GROUP BY b.level, b.state, b.place, b.year
