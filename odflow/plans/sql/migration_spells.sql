WITH dated AS (
  SELECT *, coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan') AS person,
    CAST(strptime('1 ' || month_slot, '%d %b %Y') AS DATE) AS month
  FROM migration_records
  WHERE regexp_full_match(month_slot, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
),
visits AS (
  SELECT person, month, row_number() OVER (PARTITION BY person ORDER BY month) AS visit,
    count(*) OVER (PARTITION BY person) AS last_visit
  FROM (SELECT DISTINCT person, month FROM dated)
),
moves AS (
  SELECT DISTINCT person, month, mem_status AS direction,
    CASE mem_status WHEN 'Emigrated' THEN state ELSE emigrated_immigrated_state END AS origin,
    CASE mem_status WHEN 'Emigrated' THEN emigrated_immigrated_state ELSE state END AS destination
  FROM dated
  WHERE mem_status IN ('Emigrated', 'Immigrated') AND state IS NOT NULL AND emigrated_immigrated_state IS NOT NULL
),
starts AS (
  SELECT *, visit - row_number() OVER (PARTITION BY person, direction, origin, destination ORDER BY visit) AS spell
  FROM moves JOIN visits USING (person, month)
)
SELECT person, direction, origin, destination, min(month) AS first_month, max(month) AS last_month,
  count(*) AS visits, max(visit) < max(last_visit) AS ended
FROM starts
GROUP BY person, direction, origin, destination, spell
