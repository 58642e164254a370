SELECT *, coalesce(CAST(hh_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(mem_id AS VARCHAR), 'nan') AS unique_id FROM migration_records
