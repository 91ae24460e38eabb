-- Intervals that no 'pre' warning falls in.
WITH iv AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY entity, e1, e0, value) AS iid, entity, value, e0, e1
    FROM (
        SELECT entity, value, time AS e1,
               lag("end") OVER w AS e0,
               row_number() OVER w AS rn
        FROM machine_events
        WHERE time IS NOT NULL AND entity IS NOT NULL
        WINDOW w AS (PARTITION BY entity ORDER BY time, "end" NULLS FIRST, value NULLS FIRST)
    )
    WHERE rn > 1
),
pr AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY entity, time, value) AS pid, entity, time, value
    FROM model_predictions WHERE value = 'pre'
),
m AS (
    SELECT pr.pid, iv.iid,
           (floor(epoch_us(iv.e1) / 1000000) - floor(epoch_us(pr.time) / 1000000)) / 60.0 AS mb
    FROM pr JOIN iv ON lower(pr.entity) = lower(iv.entity) AND iv.e0 < pr.time AND pr.time <= iv.e1
)
SELECT upper(entity) AS entity, e0, e1 AS event_time, value AS event
FROM iv WHERE iid NOT IN (SELECT iid FROM m)
