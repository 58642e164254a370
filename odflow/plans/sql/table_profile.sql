WITH per_column AS (
SELECT 'migration_records' AS table_name, 'hh_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(hh_id) AS non_null, CAST(8 * count(hh_id) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'mem_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(mem_id) AS non_null, CAST(8 * count(mem_id) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'mem_status' AS column_name, 'string' AS data_type, count(*) AS rows, count(mem_status) AS non_null, CAST(coalesce(sum(strlen(mem_status)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'state_code' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(state_code) AS non_null, CAST(8 * count(state_code) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'state' AS column_name, 'string' AS data_type, count(*) AS rows, count(state) AS non_null, CAST(coalesce(sum(strlen(state)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'district' AS column_name, 'string' AS data_type, count(*) AS rows, count(district) AS non_null, CAST(coalesce(sum(strlen(district)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'emigrated_immigrated_state' AS column_name, 'string' AS data_type, count(*) AS rows, count(emigrated_immigrated_state) AS non_null, CAST(coalesce(sum(strlen(emigrated_immigrated_state)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'emigrated_immigrated_district' AS column_name, 'string' AS data_type, count(*) AS rows, count(emigrated_immigrated_district) AS non_null, CAST(coalesce(sum(strlen(emigrated_immigrated_district)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'emigration_immigration_reason' AS column_name, 'string' AS data_type, count(*) AS rows, count(emigration_immigration_reason) AS non_null, CAST(coalesce(sum(strlen(emigration_immigration_reason)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'caste_category' AS column_name, 'string' AS data_type, count(*) AS rows, count(caste_category) AS non_null, CAST(coalesce(sum(strlen(caste_category)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'caste' AS column_name, 'string' AS data_type, count(*) AS rows, count(caste) AS non_null, CAST(coalesce(sum(strlen(caste)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'religion' AS column_name, 'string' AS data_type, count(*) AS rows, count(religion) AS non_null, CAST(coalesce(sum(strlen(religion)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'month_slot' AS column_name, 'string' AS data_type, count(*) AS rows, count(month_slot) AS non_null, CAST(coalesce(sum(strlen(month_slot)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'region_type' AS column_name, 'string' AS data_type, count(*) AS rows, count(region_type) AS non_null, CAST(coalesce(sum(strlen(region_type)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'psu_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(psu_id) AS non_null, CAST(8 * count(psu_id) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'emigrated_immigrated_region_type' AS column_name, 'string' AS data_type, count(*) AS rows, count(emigrated_immigrated_region_type) AS non_null, CAST(coalesce(sum(strlen(emigrated_immigrated_region_type)), 0) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'migration_records' AS table_name, 'recorded_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(recorded_at) AS non_null, CAST(8 * count(recorded_at) AS BIGINT) AS bytes FROM migration_records
UNION ALL
SELECT 'district_crosswalk' AS table_name, 'state_code' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(state_code) AS non_null, CAST(8 * count(state_code) AS BIGINT) AS bytes FROM district_crosswalk
UNION ALL
SELECT 'district_crosswalk' AS table_name, 'district' AS column_name, 'string' AS data_type, count(*) AS rows, count(district) AS non_null, CAST(coalesce(sum(strlen(district)), 0) AS BIGINT) AS bytes FROM district_crosswalk
UNION ALL
SELECT 'district_crosswalk' AS table_name, 'matched_district' AS column_name, 'string' AS data_type, count(*) AS rows, count(matched_district) AS non_null, CAST(coalesce(sum(strlen(matched_district)), 0) AS BIGINT) AS bytes FROM district_crosswalk
UNION ALL
SELECT 'standard_districts' AS table_name, 'district_code' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(district_code) AS non_null, CAST(8 * count(district_code) AS BIGINT) AS bytes FROM standard_districts
UNION ALL
SELECT 'standard_districts' AS table_name, 'state_code' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(state_code) AS non_null, CAST(8 * count(state_code) AS BIGINT) AS bytes FROM standard_districts
UNION ALL
SELECT 'standard_districts' AS table_name, 'state_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(state_name) AS non_null, CAST(coalesce(sum(strlen(state_name)), 0) AS BIGINT) AS bytes FROM standard_districts
UNION ALL
SELECT 'standard_districts' AS table_name, 'district_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(district_name) AS non_null, CAST(coalesce(sum(strlen(district_name)), 0) AS BIGINT) AS bytes FROM standard_districts
UNION ALL
SELECT 'state_points' AS table_name, 'state_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(state_name) AS non_null, CAST(coalesce(sum(strlen(state_name)), 0) AS BIGINT) AS bytes FROM state_points
UNION ALL
SELECT 'state_points' AS table_name, 'lat' AS column_name, 'double' AS data_type, count(*) AS rows, count(lat) AS non_null, CAST(8 * count(lat) AS BIGINT) AS bytes FROM state_points
UNION ALL
SELECT 'state_points' AS table_name, 'lon' AS column_name, 'double' AS data_type, count(*) AS rows, count(lon) AS non_null, CAST(8 * count(lon) AS BIGINT) AS bytes FROM state_points
UNION ALL
SELECT 'district_points' AS table_name, 'district_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(district_name) AS non_null, CAST(coalesce(sum(strlen(district_name)), 0) AS BIGINT) AS bytes FROM district_points
UNION ALL
SELECT 'district_points' AS table_name, 'state_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(state_name) AS non_null, CAST(coalesce(sum(strlen(state_name)), 0) AS BIGINT) AS bytes FROM district_points
UNION ALL
SELECT 'district_points' AS table_name, 'lat' AS column_name, 'double' AS data_type, count(*) AS rows, count(lat) AS non_null, CAST(8 * count(lat) AS BIGINT) AS bytes FROM district_points
UNION ALL
SELECT 'district_points' AS table_name, 'lon' AS column_name, 'double' AS data_type, count(*) AS rows, count(lon) AS non_null, CAST(8 * count(lon) AS BIGINT) AS bytes FROM district_points
UNION ALL
SELECT 'state_shapes' AS table_name, 'state_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(state_name) AS non_null, CAST(coalesce(sum(strlen(state_name)), 0) AS BIGINT) AS bytes FROM state_shapes
UNION ALL
SELECT 'state_shapes' AS table_name, 'state_code' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(state_code) AS non_null, CAST(8 * count(state_code) AS BIGINT) AS bytes FROM state_shapes
UNION ALL
SELECT 'state_shapes' AS table_name, 'geometry' AS column_name, 'binary' AS data_type, count(*) AS rows, count(geometry) AS non_null, CAST(coalesce(sum(octet_length(geometry)), 0) AS BIGINT) AS bytes FROM state_shapes
UNION ALL
SELECT 'district_shapes' AS table_name, 'district_code' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(district_code) AS non_null, CAST(8 * count(district_code) AS BIGINT) AS bytes FROM district_shapes
UNION ALL
SELECT 'district_shapes' AS table_name, 'district_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(district_name) AS non_null, CAST(coalesce(sum(strlen(district_name)), 0) AS BIGINT) AS bytes FROM district_shapes
UNION ALL
SELECT 'district_shapes' AS table_name, 'state_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(state_name) AS non_null, CAST(coalesce(sum(strlen(state_name)), 0) AS BIGINT) AS bytes FROM district_shapes
UNION ALL
SELECT 'district_shapes' AS table_name, 'geometry' AS column_name, 'binary' AS data_type, count(*) AS rows, count(geometry) AS non_null, CAST(coalesce(sum(octet_length(geometry)), 0) AS BIGINT) AS bytes FROM district_shapes
)
SELECT * FROM per_column
UNION ALL
SELECT table_name, NULL, NULL, rows, NULL, CAST(sum(bytes) AS BIGINT) FROM per_column GROUP BY table_name, rows
