-- include chunks
,
-- include stop_words
, tok AS (SELECT n.doc_id::VARCHAR || '_chunk_' || n.chunk_index::VARCHAR AS chunk_id,
                list_filter(regexp_extract_all(lower(n.text), '[\p{L}\p{N}_]{2,}'),
                            lambda t: NOT list_contains(s.stop_words, t)) AS toks FROM numbered n, stop s),
terms AS (SELECT chunk_id, unnest(toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS term
          FROM tok),
tf AS (SELECT chunk_id, term, count(*) AS tf FROM terms GROUP BY ALL),
nn AS (SELECT count(*) AS n FROM numbered),
vocab AS (SELECT term, sum(tf) AS count, count(*) AS df FROM tf GROUP BY term ORDER BY count DESC, term LIMIT 5000),
v AS (SELECT term, count, df, ln((1 + (SELECT n FROM nn)) / (1 + df)) + 1 AS idf FROM vocab)
