SELECT * FROM migration_records WHERE caste = 'Godur'
