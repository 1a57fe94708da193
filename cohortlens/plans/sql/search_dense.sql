WITH
-- include cosine
SELECT query_id, rank::INT AS rank, vec_id, doc_id, source_type, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM sc WHERE score >= 0.22)
WHERE rank <= 3
