WITH
-- include cosine
, top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rn FROM sc)
          WHERE rn <= 5 AND score >= 0.40),
g AS (SELECT query_id, count(*)::INT AS n_hits, list_sort(list(DISTINCT doc_id)) AS doc_ids FROM top GROUP BY query_id)
SELECT q.query_id, coalesce(n_hits, 0) AS n_hits, coalesce(doc_ids, []::BIGINT[]) AS doc_ids,
       coalesce(len(doc_ids) >= 2, false) AS candidate FROM q LEFT JOIN g USING (query_id)
