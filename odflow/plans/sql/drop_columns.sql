SELECT * EXCLUDE (region_type, psu_id, emigrated_immigrated_region_type) FROM migration_records
