-- Per upper-cased machine: intervals, detected, warnings, false alarms, mean earliest warning.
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
),
ivs AS (
    SELECT upper(iv.entity) AS entity, iv.iid, max(m.mb) AS first_warning
    FROM iv LEFT JOIN m ON m.iid = iv.iid GROUP BY upper(iv.entity), iv.iid
),
prs AS (
    SELECT upper(pr.entity) AS entity, pr.pid, count(m.iid) AS hits
    FROM pr LEFT JOIN m ON m.pid = pr.pid GROUP BY upper(pr.entity), pr.pid
),
a AS (
    SELECT entity, count(*) AS intervals, count(first_warning) AS detected, avg(first_warning) AS mean_first
    FROM ivs GROUP BY entity
),
b AS (
    SELECT entity, count(*) AS predictions, count(*) FILTER (WHERE hits = 0) AS false_alarms
    FROM prs GROUP BY entity
)
SELECT coalesce(a.entity, b.entity) AS entity,
       coalesce(a.intervals, 0) AS intervals,
       coalesce(a.detected, 0) AS detected,
       coalesce(b.predictions, 0) AS predictions,
       coalesce(b.false_alarms, 0) AS false_alarms,
       a.mean_first AS mean_first_warning_minutes
FROM a FULL OUTER JOIN b ON a.entity = b.entity
