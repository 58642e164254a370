WITH statuses(status) AS (
    VALUES ('Member of the household'), ('Emigrated'), ('Immigrated'), ('Deceased'), ('Not a member')
),
repaired AS (
    SELECT DISTINCT m.* REPLACE (coalesce(s.status, trim(m.mem_status, ' ')) AS mem_status)
    FROM migration_records m LEFT JOIN statuses s ON lower(trim(m.mem_status, ' ')) = lower(s.status)
),
usable AS (
    SELECT *, rank() OVER (
        PARTITION BY hh_id, mem_id, month_slot ORDER BY recorded_at DESC NULLS LAST
    ) AS place
    FROM repaired
    WHERE mem_id IS NOT NULL
        AND mem_status IN (SELECT status FROM statuses)
        AND regexp_full_match(month_slot, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
)
SELECT * EXCLUDE (place)
FROM usable
WHERE place = 1
QUALIFY count(*) OVER (PARTITION BY hh_id, mem_id, month_slot) = 1
