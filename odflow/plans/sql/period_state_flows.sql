SELECT state AS origin, emigrated_immigrated_state AS destination, count(DISTINCT coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan')) AS count
FROM migration_records
WHERE mem_status = 'Emigrated' AND state IS NOT NULL AND emigrated_immigrated_state IS NOT NULL
  AND month_slot IN ('Jan 2024', 'Feb 2024', 'Mar 2024', 'Apr 2024', 'May 2024', 'Jun 2024',
                     'Jul 2024', 'Aug 2024', 'Sep 2024', 'Oct 2024', 'Nov 2024', 'Dec 2024')
GROUP BY 1, 2
