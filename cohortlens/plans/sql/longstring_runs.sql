WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id),
long_v AS (
  SELECT response_id, pos, v FROM r,
  (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(pos)) q,
  LATERAL (SELECT CASE q.pos WHEN 1 THEN r.cared_about WHEN 2 THEN r.excited WHEN 3 THEN r.helpful_info WHEN 4 THEN r.trust_leadership WHEN 5 THEN r.morale END AS v) x
),
runs_break AS (
  SELECT response_id, max(len) AS run_break FROM (
    SELECT response_id, count(*) AS len FROM (
      SELECT response_id, v, pos,
             CASE WHEN v IS NULL THEN -pos ELSE pos - row_number() OVER (PARTITION BY response_id, v ORDER BY pos) END AS isl
      FROM long_v) GROUP BY response_id, v, isl) GROUP BY response_id
), runs_skip AS (
  SELECT r.response_id, coalesce(max(len), 0) AS run_skip FROM r LEFT JOIN (
    SELECT response_id, count(*) AS len FROM (
      SELECT response_id, v,
             row_number() OVER (PARTITION BY response_id ORDER BY pos)
             - row_number() OVER (PARTITION BY response_id, v ORDER BY pos) AS isl
      FROM long_v WHERE v IS NOT NULL) GROUP BY response_id, v, isl) s ON r.response_id = s.response_id
  GROUP BY r.response_id
)
SELECT response_id, run_skip::INT AS run_skip, run_break::INT AS run_break, run_skip > 3 AS flagged_skip, run_break > 3 AS flagged_break FROM runs_skip JOIN runs_break USING (response_id)
