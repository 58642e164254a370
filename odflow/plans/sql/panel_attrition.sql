WITH dated AS (
  SELECT DISTINCT state, mem_status, coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan') AS person, strptime('01 ' || month_slot, '%d %b %Y')::DATE AS month
  FROM migration_records
  WHERE regexp_full_match(month_slot, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
),
waves AS (
  SELECT DISTINCT state, mem_status, person, make_date(year(month), (month(month) - 1) // 4 * 4 + 1, 1) AS wave FROM dated
),
seen_again AS (
  SELECT a.person, a.wave, min(b.wave) AS later
  FROM (SELECT DISTINCT person, wave FROM waves) a LEFT JOIN (SELECT DISTINCT person, wave FROM waves) b
    ON a.person = b.person AND b.wave > a.wave
  GROUP BY a.person, a.wave
)
SELECT state, wave, mem_status, count(*) AS seen,
  count(*) FILTER (WHERE later = wave + INTERVAL 4 MONTH) AS stayed,
  count(*) FILTER (WHERE later > wave + INTERVAL 4 MONTH) AS returned,
  count(*) FILTER (WHERE later IS NULL) AS lost
FROM waves JOIN seen_again USING (person, wave)
WHERE wave < (SELECT max(wave) FROM waves)
GROUP BY state, wave, mem_status
