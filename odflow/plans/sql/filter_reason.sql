SELECT * FROM migration_records WHERE emigration_immigration_reason = 'Marriage'
