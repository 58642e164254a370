WITH flows AS (
  SELECT state AS origin, emigrated_immigrated_state AS destination,
         count(DISTINCT coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan')) AS count
  FROM migration_records
  WHERE mem_status = 'Emigrated' AND state IS NOT NULL AND emigrated_immigrated_state IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total_migrants, count(*) AS num_flows FROM flows
