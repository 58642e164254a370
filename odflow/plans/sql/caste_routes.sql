WITH moves AS (
  SELECT DISTINCT state AS origin, caste, emigrated_immigrated_state AS destination, coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan') AS person
  FROM migration_records
  WHERE mem_status = 'Emigrated' AND emigrated_immigrated_state IS NOT NULL AND caste NOT IN ('', 'nan')
),
routes AS (SELECT origin, caste, destination, count(DISTINCT person) AS count FROM moves GROUP BY ALL),
castes AS (SELECT origin, caste, count(DISTINCT person) AS a FROM moves GROUP BY ALL),
destinations AS (SELECT origin, destination, count(DISTINCT person) AS b FROM moves GROUP BY ALL),
origins AS (SELECT origin, count(DISTINCT person) AS c FROM moves GROUP BY ALL)
SELECT origin, caste, destination, count, a * b / CAST(c AS DOUBLE) AS expected, count / (a * b / CAST(c AS DOUBLE)) AS ratio
FROM routes JOIN castes USING (origin, caste) JOIN destinations USING (origin, destination) JOIN origins USING (origin)
