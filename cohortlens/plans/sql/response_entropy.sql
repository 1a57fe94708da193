WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id),
long_v AS (
  SELECT response_id, pos, v FROM r,
  (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(pos)) q,
  LATERAL (SELECT CASE q.pos WHEN 1 THEN r.cared_about WHEN 2 THEN r.excited WHEN 3 THEN r.helpful_info WHEN 4 THEN r.trust_leadership WHEN 5 THEN r.morale END AS v) x
),
ent AS (
  SELECT response_id, -sum(f * ln(f + 1e-12)) / ln(5) AS entropy FROM (
    SELECT response_id, coalesce(v, -999) AS vv, count(*) / 5.0 AS f FROM long_v GROUP BY response_id, vv)
  GROUP BY response_id
)
SELECT response_id, entropy, entropy < 0.28 AS flagged FROM ent
