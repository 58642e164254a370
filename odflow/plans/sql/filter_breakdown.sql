SELECT * FROM migration_records WHERE religion = 'Chandra Marga'
