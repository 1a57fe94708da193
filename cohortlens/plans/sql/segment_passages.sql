WITH RECURSIVE
-- include postings
, qt AS (SELECT q.query_id, list_filter(regexp_extract_all(lower(q.topic), '[\p{L}\p{N}_]{2,}'),
                                       lambda t: NOT list_contains(s.stop_words, t)) AS toks FROM topic_queries q, stop s),
qterms AS (SELECT query_id, unnest(toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS term FROM qt),
qtf AS (SELECT query_id, term, count(*) AS tf FROM qterms GROUP BY ALL),
qraw AS (SELECT query_id, term, tf * v.idf AS w FROM qtf JOIN v USING (term)),
qw AS (SELECT query_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY query_id)) AS weight FROM qraw),
sc AS (SELECT qw.query_id, post.chunk_id, sum(qw.weight * post.weight) AS score FROM qw JOIN post USING (term) GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id) AS rank FROM sc WHERE score > 0)
        WHERE rank <= 3),
model AS (SELECT DISTINCT ON (segment) * FROM prototypes WHERE saved_at = (SELECT max(saved_at) FROM prototypes) ORDER BY segment),
marked AS (SELECT segment, item FROM (UNPIVOT (SELECT segment, cared_about, excited, helpful_info, trust_leadership, morale FROM model)
           ON cared_about, excited, helpful_info, trust_leadership, morale INTO NAME item VALUE z) WHERE z > 0.5 OR z < -0.5),
asked AS (SELECT segment, query_id FROM marked JOIN codebook c USING (item) JOIN topic_queries USING (construct_id) WHERE c.is_primary
          UNION SELECT segment, query_id FROM model, topic_queries WHERE construct_id IS NULL),
hits AS (SELECT segment, top.query_id, top.rank, top.chunk_id, top.score FROM top JOIN asked USING (query_id)),
first AS (SELECT segment, chunk_id, arg_min(query_id, (query_id, rank)) AS query_id, arg_min(rank, (query_id, rank)) AS rank,
                 arg_min(score, (query_id, rank)) AS score FROM hits GROUP BY ALL),
pos AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY query_id, rank) AS position FROM first),
kept AS (SELECT * FROM pos WHERE position <= 6)
SELECT segment, position::INT AS position, chunk_id, query_id, score,
       row_number() OVER (PARTITION BY segment ORDER BY score DESC, chunk_id) <= 3 AS for_persona
FROM kept
