WITH flows AS (
  SELECT state AS origin, emigrated_immigrated_state AS destination,
         count(DISTINCT coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan')) AS count
  FROM migration_records
  WHERE mem_status = 'Emigrated' AND state IS NOT NULL AND emigrated_immigrated_state IS NOT NULL
  GROUP BY 1, 2
),
pts AS (
  SELECT state_name, min(lat) AS lat, min(lon) AS lon
  FROM (SELECT DISTINCT state_name, lat, lon FROM state_points)
  GROUP BY state_name
  HAVING count(*) = 1 AND min(lat) IS NOT NULL AND min(lon) IS NOT NULL
),
inc AS (
  SELECT destination AS place, CAST(sum(count) AS BIGINT) AS in_total,
         list(struct_pack(name := origin, count := count) ORDER BY origin) AS inflows
  FROM flows GROUP BY destination
),
outg AS (
  SELECT origin AS place, CAST(sum(count) AS BIGINT) AS out_total,
         list(struct_pack(name := destination, count := count) ORDER BY destination) AS outflows
  FROM flows GROUP BY origin
),
profiles AS (
  SELECT coalesce(i.place, o.place) AS place, p.lat, p.lon, i.in_total, i.inflows, o.out_total, o.outflows
  FROM inc i FULL JOIN outg o ON i.place = o.place
  JOIN pts p ON p.state_name = coalesce(i.place, o.place)
)
SELECT place, lat, lon, in_total, out_total, inflows, outflows,
       '<b>' || place || '</b><br>'
       || CASE WHEN inflows IS NOT NULL THEN '<br><b>Inflows:</b> ' || format('{:,}', in_total) || ' migrants<br>'
            || array_to_string(list_transform(inflows, lambda x: 'From ' || x.name || ': ' || format('{:,}', x.count)), '<br>') ELSE '' END
       || CASE WHEN inflows IS NOT NULL AND outflows IS NOT NULL THEN '<br>' ELSE '' END
       || CASE WHEN outflows IS NOT NULL THEN '<br><b>Outflows:</b> ' || format('{:,}', out_total) || ' migrants<br>'
            || array_to_string(list_transform(outflows, lambda x: 'To ' || x.name || ': ' || format('{:,}', x.count)), '<br>') ELSE '' END AS label
FROM profiles
