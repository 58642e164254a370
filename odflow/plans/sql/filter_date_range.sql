SELECT * FROM migration_records WHERE CASE WHEN regexp_full_match(month_slot, '[A-Za-z]{3} [0-9]{4}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(month_slot, 1, 3))) > 0 THEN make_date(CAST(substr(month_slot, 5, 4) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(month_slot, 1, 3))), 1) END BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
