WITH flows AS (
  SELECT state AS origin, emigrated_immigrated_state AS destination,
         count(DISTINCT coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan')) AS count
  FROM migration_records
  WHERE mem_status = 'Emigrated' AND state IS NOT NULL AND emigrated_immigrated_state IS NOT NULL
  GROUP BY 1, 2
),
scaled AS (SELECT *, max(count) OVER () AS max_count FROM flows)
SELECT origin, destination, count, least(12, greatest(4, 1.5 * greatest(0.5, 8 * ln(1 + count) / ln(1 + max_count)))) AS arrow_size FROM scaled
