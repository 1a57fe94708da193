WITH
-- include aligned
,
-- include assigned_core
, latest AS (SELECT person_id, wave, arg_max(response_id, (submitted_at, response_id)) AS response_id
             FROM r WHERE person_id IS NOT NULL GROUP BY person_id, wave),
fr AS (SELECT l.person_id, a.segment AS from_segment FROM latest l JOIN asg a USING (response_id) WHERE l.wave = 1),
tt AS (SELECT l.person_id, a.segment AS to_segment FROM latest l JOIN al a USING (response_id) WHERE l.wave = 2),
g AS (SELECT from_segment, to_segment, count(*) AS n FROM fr JOIN tt USING (person_id) GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY from_segment) AS share,
             coalesce(sum(CASE WHEN from_segment = to_segment THEN n END) OVER (PARTITION BY from_segment), 0)
             / sum(n) OVER (PARTITION BY from_segment) AS stay_rate FROM g)
SELECT *, CASE WHEN stay_rate >= 0.70 THEN 'HIGH' WHEN stay_rate >= 0.50 THEN 'MEDIUM' ELSE 'LOW' END AS band FROM s
