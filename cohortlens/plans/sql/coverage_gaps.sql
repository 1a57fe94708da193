WITH
-- include cosine
, b AS (SELECT q.query_id, q.topic, max(sc.score) AS best_score FROM q LEFT JOIN sc USING (query_id) GROUP BY ALL)
SELECT query_id, topic, best_score, coalesce(best_score < 0.28, true) AS gap,
       avg((NOT coalesce(best_score < 0.28, true))::INT) OVER () AS coverage_rate FROM b
