WITH
-- include cosine
, cand AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rn FROM sc
                          WHERE score >= 0.30) WHERE rn <= 9),
f AS (SELECT *, bool_or(source_type = 'org') OVER (PARTITION BY query_id) AS has_org,
             row_number() OVER (PARTITION BY query_id, source_type ORDER BY score DESC, vec_id) AS sr FROM cand),
k AS (SELECT * FROM f WHERE (has_org AND ((source_type = 'org' AND sr <= 2) OR (source_type = 'codebook' AND sr = 1)))
                         OR (NOT has_org AND source_type = 'codebook' AND sr <= 3)),
o AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY CASE WHEN source_type = 'org' THEN 0 ELSE 1 END,
                                   score DESC, vec_id) AS rank FROM k)
SELECT query_id, rank::INT AS rank, vec_id, source_type, score, has_org AS grounded FROM o WHERE rank <= 3
