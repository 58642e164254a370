SELECT * FROM migration_records
