-- Closest right tag of every distinct left tag by case-insensitive edit distance in characters.
WITH chars AS (
    SELECT c, row_number() OVER (ORDER BY c) AS i
    FROM (SELECT DISTINCT unnest(string_split(lower(coalesce(left_tag, '') || coalesce(left_description, '')
                                                   || coalesce(right_tag, '') || coalesce(right_description, '')), '')) AS c
          FROM tag_catalog)
    WHERE ord(c) > 127
),
-- one control byte per accented letter, so byte-wise edit distance counts characters
mp AS (
    SELECT coalesce(string_agg(c, '' ORDER BY i), '') AS src,
           coalesce(string_agg(chr(CAST(i AS INTEGER)), '' ORDER BY i), '') AS dst
    FROM chars
),
src AS (SELECT DISTINCT left_tag AS s FROM tag_catalog WHERE left_tag IS NOT NULL),
cand AS (SELECT right_tag AS t, min(line_no) AS rank FROM tag_catalog WHERE right_tag IS NOT NULL GROUP BY right_tag),
pairs AS (SELECT s, t, rank, levenshtein(translate(lower(s), mp.src, mp.dst), translate(lower(t), mp.src, mp.dst)) AS d FROM src, cand, mp),
best AS (SELECT s, arg_min(t, (d, rank)) AS t, min(d) AS d FROM pairs GROUP BY s)
SELECT src.s AS left_tag, coalesce(best.t, '') AS match, CAST(coalesce(best.d, 2147483647) AS INTEGER) AS distance
FROM src LEFT JOIN best ON best.s = src.s
