-- Every timed reading plus stand-ins every median interval inside each series' gaps, interpolated.
WITH r AS (
    SELECT entity, signal, time, value, source_file, line_no FROM sensor_readings WHERE time IS NOT NULL
),
p AS (
    SELECT *, lag(time) OVER w AS pt, lag(value) OVER w AS pv
    FROM r WINDOW w AS (PARTITION BY entity, signal ORDER BY time, source_file, line_no)
),
d AS (SELECT *, (time - pt) * 1000 AS d FROM p),
m AS (
    SELECT entity, signal, quantile_disc(d, 0.5) AS med FROM d WHERE d IS NOT NULL GROUP BY entity, signal
),
g AS (
    SELECT d.entity, d.signal, d.pt, d.pv, d.time AS t1, d.value AS v1, CAST(m.med / 1000 AS BIGINT) AS step
    FROM d JOIN m ON d.entity = m.entity AND d.signal IS NOT DISTINCT FROM m.signal
    WHERE m.med > 0 AND d.d >= 10 * m.med
),
s AS (
    SELECT entity, signal, pt, pv, t1, v1, unnest(range(pt + step, t1, step)) AS t FROM g
)
SELECT entity, signal, time, value, false AS filled FROM r
UNION ALL
SELECT entity, signal, t AS time, pv + (v1 - pv) * (t - pt) / (t1 - pt) AS value, true AS filled FROM s
