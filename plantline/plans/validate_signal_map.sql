-- (entity, tag) pairs listed more than once, with their sorted distinct signals.
SELECT entity, tag, count(*) AS rows, list_sort(list_distinct(list(signal))) AS signals
FROM signal_map GROUP BY entity, tag HAVING count(*) > 1
