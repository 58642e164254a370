SELECT *, CAST(row_number() OVER (ORDER BY hh_id ASC NULLS FIRST, mem_id ASC NULLS FIRST, month_slot ASC NULLS FIRST, recorded_at ASC NULLS FIRST, mem_status ASC NULLS FIRST, state_code ASC NULLS FIRST, state ASC NULLS FIRST, district ASC NULLS FIRST, emigrated_immigrated_state ASC NULLS FIRST, emigrated_immigrated_district ASC NULLS FIRST, emigration_immigration_reason ASC NULLS FIRST, caste_category ASC NULLS FIRST, caste ASC NULLS FIRST, religion ASC NULLS FIRST, region_type ASC NULLS FIRST, psu_id ASC NULLS FIRST, emigrated_immigrated_region_type ASC NULLS FIRST) AS INTEGER) AS position
FROM (SELECT * FROM migration_records ORDER BY hh_id ASC NULLS FIRST, mem_id ASC NULLS FIRST, month_slot ASC NULLS FIRST, recorded_at ASC NULLS FIRST, mem_status ASC NULLS FIRST, state_code ASC NULLS FIRST, state ASC NULLS FIRST, district ASC NULLS FIRST, emigrated_immigrated_state ASC NULLS FIRST, emigrated_immigrated_district ASC NULLS FIRST, emigration_immigration_reason ASC NULLS FIRST, caste_category ASC NULLS FIRST, caste ASC NULLS FIRST, religion ASC NULLS FIRST, region_type ASC NULLS FIRST, psu_id ASC NULLS FIRST, emigrated_immigrated_region_type ASC NULLS FIRST LIMIT 5)
