WITH RECURSIVE
-- include vocabulary
, raw_w AS (SELECT tf.chunk_id, tf.term, tf.tf * v.idf AS w FROM tf JOIN v USING (term))
SELECT chunk_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY chunk_id)) AS weight FROM raw_w
