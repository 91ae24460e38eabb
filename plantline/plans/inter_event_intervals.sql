-- Consecutive events per exact entity: previous end and this start.
SELECT entity, value, e0, e1
FROM (
    SELECT entity, value, time AS e1,
           lag("end") OVER w AS e0,
           row_number() OVER w AS rn
    FROM machine_events
    WHERE time IS NOT NULL AND entity IS NOT NULL
    WINDOW w AS (PARTITION BY entity ORDER BY time, "end" NULLS FIRST, value NULLS FIRST)
)
WHERE rn > 1
