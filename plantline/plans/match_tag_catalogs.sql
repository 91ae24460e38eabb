-- Both catalogs matched both ways by tag, description and both, by edit distance in characters.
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
left_tag_c AS (
    SELECT right_tag AS t, min(line_no) AS rank FROM tag_catalog WHERE right_tag IS NOT NULL GROUP BY right_tag
),
left_tag_s AS (SELECT DISTINCT left_tag AS s FROM tag_catalog WHERE left_tag IS NOT NULL),
left_tag AS (
    SELECT s, arg_min(t, (d, rank)) AS t, min(d) AS d
    FROM (SELECT s, t, rank, levenshtein(translate(lower(s), mp.src, mp.dst), translate(lower(t), mp.src, mp.dst)) AS d FROM left_tag_s, left_tag_c, mp)
    GROUP BY s
),
left_descr_c AS (
    SELECT right_description AS t, min(line_no) AS rank FROM tag_catalog WHERE right_description IS NOT NULL GROUP BY right_description
),
left_descr_s AS (SELECT DISTINCT left_description AS s FROM tag_catalog WHERE left_description IS NOT NULL),
left_descr AS (
    SELECT s, arg_min(t, (d, rank)) AS t, min(d) AS d
    FROM (SELECT s, t, rank, levenshtein(translate(lower(s), mp.src, mp.dst), translate(lower(t), mp.src, mp.dst)) AS d FROM left_descr_s, left_descr_c, mp)
    GROUP BY s
),
left_both_c AS (
    SELECT right_tag || ' - ' || right_description AS t, min(line_no) AS rank FROM tag_catalog WHERE right_tag || ' - ' || right_description IS NOT NULL GROUP BY right_tag || ' - ' || right_description
),
left_both_s AS (SELECT DISTINCT left_tag || ' - ' || left_description AS s FROM tag_catalog WHERE left_tag || ' - ' || left_description IS NOT NULL),
left_both AS (
    SELECT s, arg_min(t, (d, rank)) AS t, min(d) AS d
    FROM (SELECT s, t, rank, levenshtein(translate(lower(s), mp.src, mp.dst), translate(lower(t), mp.src, mp.dst)) AS d FROM left_both_s, left_both_c, mp)
    GROUP BY s
),
right_tag_c AS (
    SELECT left_tag AS t, min(line_no) AS rank FROM tag_catalog WHERE left_tag IS NOT NULL GROUP BY left_tag
),
right_tag_s AS (SELECT DISTINCT right_tag AS s FROM tag_catalog WHERE right_tag IS NOT NULL),
right_tag AS (
    SELECT s, arg_min(t, (d, rank)) AS t, min(d) AS d
    FROM (SELECT s, t, rank, levenshtein(translate(lower(s), mp.src, mp.dst), translate(lower(t), mp.src, mp.dst)) AS d FROM right_tag_s, right_tag_c, mp)
    GROUP BY s
),
right_descr_c AS (
    SELECT left_description AS t, min(line_no) AS rank FROM tag_catalog WHERE left_description IS NOT NULL GROUP BY left_description
),
right_descr_s AS (SELECT DISTINCT right_description AS s FROM tag_catalog WHERE right_description IS NOT NULL),
right_descr AS (
    SELECT s, arg_min(t, (d, rank)) AS t, min(d) AS d
    FROM (SELECT s, t, rank, levenshtein(translate(lower(s), mp.src, mp.dst), translate(lower(t), mp.src, mp.dst)) AS d FROM right_descr_s, right_descr_c, mp)
    GROUP BY s
),
right_both_c AS (
    SELECT left_tag || ' - ' || left_description AS t, min(line_no) AS rank FROM tag_catalog WHERE left_tag || ' - ' || left_description IS NOT NULL GROUP BY left_tag || ' - ' || left_description
),
right_both_s AS (SELECT DISTINCT right_tag || ' - ' || right_description AS s FROM tag_catalog WHERE right_tag || ' - ' || right_description IS NOT NULL),
right_both AS (
    SELECT s, arg_min(t, (d, rank)) AS t, min(d) AS d
    FROM (SELECT s, t, rank, levenshtein(translate(lower(s), mp.src, mp.dst), translate(lower(t), mp.src, mp.dst)) AS d FROM right_both_s, right_both_c, mp)
    GROUP BY s
)
SELECT 'left_to_right' AS direction, x.line_no, x.left_tag AS source_tag, x.left_description AS source_description,
       coalesce(a.t, '') AS match_tag, CAST(coalesce(a.d, 2147483647) AS INTEGER) AS tag_distance,
       coalesce(b.t, '') AS match_description, CAST(coalesce(b.d, 2147483647) AS INTEGER) AS descr_distance,
       coalesce(c.t, '') AS match_both, CAST(coalesce(c.d, 2147483647) AS INTEGER) AS both_distance
FROM tag_catalog x
LEFT JOIN left_tag a ON a.s = x.left_tag
LEFT JOIN left_descr b ON b.s = x.left_description
LEFT JOIN left_both c ON c.s = x.left_tag || ' - ' || x.left_description
UNION ALL
SELECT 'right_to_left' AS direction, x.line_no, x.right_tag AS source_tag, x.right_description AS source_description,
       coalesce(a.t, '') AS match_tag, CAST(coalesce(a.d, 2147483647) AS INTEGER) AS tag_distance,
       coalesce(b.t, '') AS match_description, CAST(coalesce(b.d, 2147483647) AS INTEGER) AS descr_distance,
       coalesce(c.t, '') AS match_both, CAST(coalesce(c.d, 2147483647) AS INTEGER) AS both_distance
FROM tag_catalog x
LEFT JOIN right_tag a ON a.s = x.right_tag
LEFT JOIN right_descr b ON b.s = x.right_description
LEFT JOIN right_both c ON c.s = x.right_tag || ' - ' || x.right_description
