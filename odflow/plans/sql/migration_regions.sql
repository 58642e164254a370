WITH RECURSIVE spellings AS (
    SELECT DISTINCT c.state_code, s.state_name, c.district, s.district_code
    FROM district_crosswalk c
    JOIN standard_districts s ON s.state_code = c.state_code AND s.district_name = c.matched_district
),
flows AS (
    SELECT o.district_code AS origin, d.district_code AS destination,
        count(DISTINCT coalesce(m.hh_id::VARCHAR, 'nan') || '_' || coalesce(m.mem_id::VARCHAR, 'nan')) AS people
    FROM migration_records m
    JOIN spellings o ON o.state_code = m.state_code AND o.district = m.district
    JOIN spellings d ON d.state_name = m.emigrated_immigrated_state AND d.district = m.emigrated_immigrated_district
    WHERE m.mem_status = 'Emigrated' AND o.district_code <> d.district_code
    GROUP BY ALL
),
inflows AS (
    SELECT s.district_code, coalesce(sum(f.people), 0)::BIGINT AS inflow
    FROM standard_districts s LEFT JOIN flows f ON f.destination = s.district_code
    GROUP BY ALL
),
targets AS (
    SELECT f.origin, f.destination, i.inflow AS inflow_there
    FROM flows f JOIN inflows i ON i.district_code = f.destination
    QUALIFY row_number() OVER (PARTITION BY f.origin ORDER BY f.people DESC, i.inflow DESC, f.destination) = 1
),
pointed AS (
    SELECT i.district_code, i.inflow, CASE WHEN t.inflow_there > i.inflow THEN t.destination END AS follows
    FROM inflows i LEFT JOIN targets t ON t.origin = i.district_code
),
walked AS (
    SELECT district_code, district_code AS place, 0 AS steps FROM pointed
    UNION ALL
    SELECT w.district_code, p.follows, w.steps + 1
    FROM walked w JOIN pointed p ON p.district_code = w.place
    WHERE p.follows IS NOT NULL
)
SELECT p.district_code, p.inflow, p.follows, w.place AS centre, w.steps
FROM pointed p JOIN (SELECT * FROM walked QUALIFY row_number() OVER (PARTITION BY district_code ORDER BY steps DESC) = 1) w
    USING (district_code)
