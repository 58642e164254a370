SELECT * FROM migration_records WHERE mem_status = 'Immigrated'
