SELECT * FROM migration_records WHERE mem_status IN ('Emigrated', 'Immigrated')
