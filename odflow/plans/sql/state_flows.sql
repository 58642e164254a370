SELECT direction, origin, destination, count(DISTINCT unique_id) AS count
FROM (
  SELECT mem_status AS direction,
         CASE WHEN mem_status = 'Emigrated' THEN state ELSE emigrated_immigrated_state END AS origin,
         CASE WHEN mem_status = 'Emigrated' THEN emigrated_immigrated_state ELSE state END AS destination,
         coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan') AS unique_id
  FROM migration_records
  WHERE mem_status IN ('Emigrated', 'Immigrated')
)
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY 1, 2, 3
