WITH flows AS (
  SELECT state AS origin, emigrated_immigrated_state AS destination,
         count(DISTINCT coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan')) AS count
  FROM migration_records
  WHERE mem_status = 'Emigrated' AND state IS NOT NULL AND emigrated_immigrated_state IS NOT NULL
  GROUP BY 1, 2
),
inc AS (SELECT destination AS place, sum(count) AS t FROM flows GROUP BY destination),
outg AS (SELECT origin AS place, sum(count) AS t FROM flows GROUP BY origin)
SELECT coalesce(i.place, o.place) AS place,
       CAST(coalesce(i.t, 0) AS BIGINT) AS in_total,
       CAST(coalesce(o.t, 0) AS BIGINT) AS out_total,
       CAST(coalesce(i.t, 0) - coalesce(o.t, 0) AS BIGINT) AS net
FROM inc i FULL JOIN outg o ON i.place = o.place
