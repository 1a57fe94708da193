WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id),
long_v AS (
  SELECT response_id, pos, v FROM r,
  (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(pos)) q,
  LATERAL (SELECT CASE q.pos WHEN 1 THEN r.cared_about WHEN 2 THEN r.excited WHEN 3 THEN r.helpful_info WHEN 4 THEN r.trust_leadership WHEN 5 THEN r.morale END AS v) x
),
sdv AS (
  SELECT response_id, count(v) AS answered, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd
  FROM long_v GROUP BY response_id
)
SELECT response_id, answered::INT AS answered, sd, coalesce(sd < 0.2, false) AS flagged FROM sdv
