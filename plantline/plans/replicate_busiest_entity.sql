-- Three copies of the busiest entity shifted by 100 days each, wrapped once.
WITH busiest AS (
    SELECT entity
    FROM (SELECT entity, count(*) AS rows, min((source_file, line_no)) AS first_seen
          FROM sensor_readings GROUP BY entity)
    ORDER BY rows DESC, first_seen
    LIMIT 1
),
src AS (
    SELECT r.* FROM sensor_readings r JOIN busiest b ON r.entity = b.entity
    WHERE r.time IS NOT NULL
),
bounds AS (
    SELECT arg_min(time, (source_file, line_no)) AS first_t,
           arg_max(time, (source_file, line_no)) AS last_t
    FROM src
),
copies AS (SELECT * FROM (VALUES (1, 'replica-1'), (2, 'replica-2'), (3, 'replica-3')) AS c(i, name))
SELECT c.name AS entity,
       CASE WHEN s.time + c.i * 8640000000000 > b.last_t
            THEN s.time + c.i * 8640000000000 - b.last_t + b.first_t
            ELSE s.time + c.i * 8640000000000 END AS time,
       s.signal, s.value, s.batch, s.source_file, s.line_no
FROM src s, bounds b, copies c
