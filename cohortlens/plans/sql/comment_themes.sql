WITH
-- include assigned
,
-- include stop_words
,
c AS (SELECT segment, response_id, trim(comments, E' \t\n\r\f\x0b') AS t FROM asg WHERE comments IS NOT NULL AND trim(comments, E' \t\n\r\f\x0b') <> ''),
sz AS (SELECT segment, count(*) AS nc FROM c GROUP BY segment HAVING count(*) >= 10),
tok AS (SELECT DISTINCT c.segment, c.response_id, c.t, unnest(regexp_extract_all(lower(c.t), '[\p{L}\p{N}_]{2,}')) AS code
        FROM c JOIN sz USING (segment)),
codes AS (SELECT * FROM tok WHERE code NOT IN (SELECT unnest(stop_words) FROM stop)),
g AS (SELECT segment, code, count(*) AS mentions, list(t ORDER BY response_id)[1:3] AS quotes FROM codes GROUP BY ALL)
SELECT g.segment, code, mentions, mentions / sz.nc AS support, quotes FROM g JOIN sz USING (segment) WHERE mentions >= 3
