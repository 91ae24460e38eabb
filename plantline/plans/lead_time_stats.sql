-- Lead-time maximum, minimum and mean per entity, labels and event time.
WITH detail AS (
WITH iv AS (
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
),
pr AS (
    SELECT entity, time, value FROM model_predictions WHERE value = 'pre'
)
SELECT upper(coalesce(pr.entity, iv.entity)) AS entity,
       pr.time AS pred_time,
       iv.e1 AS event_time,
       CASE WHEN pr.entity IS NOT NULL AND iv.entity IS NOT NULL
            THEN (floor(epoch_us(iv.e1) / 1000000) - floor(epoch_us(pr.time) / 1000000)) / 60.0
       END AS minutes_before,
       pr.value AS prediction,
       iv.value AS event
FROM pr FULL OUTER JOIN iv
  ON lower(pr.entity) = lower(iv.entity) AND iv.e0 < pr.time AND pr.time <= iv.e1
)
SELECT entity, prediction, event, event_time,
       max(minutes_before) AS max_minutes_before,
       min(minutes_before) AS min_minutes_before,
       avg(minutes_before) AS avg_minutes_before
FROM detail
GROUP BY entity, prediction, event, event_time
