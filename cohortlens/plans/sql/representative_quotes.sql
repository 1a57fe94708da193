WITH
-- include assigned
,
-- include centroid_only
, zc AS (SELECT segment, avg(z_cared_about) c1, avg(z_excited) c2, avg(z_helpful_info) c3, avg(z_trust_leadership) c4,
                avg(z_morale) c5 FROM asg GROUP BY segment),
zd AS (SELECT asg.response_id, asg.segment, asg.person_id, asg.comments,
              sqrt((z_cared_about - c1) ^ 2 + (z_excited - c2) ^ 2 + (z_helpful_info - c3) ^ 2 + (z_trust_leadership - c4) ^ 2
                   + (z_morale - c5) ^ 2) AS distance FROM asg JOIN zc USING (segment)),
pool AS (SELECT * FROM (SELECT zd.*, row_number() OVER (PARTITION BY segment ORDER BY distance, response_id) AS pos
                        FROM zd JOIN outl USING (response_id) WHERE NOT outlier) WHERE pos <= 15),
el AS (SELECT * FROM pool WHERE length(trim(comments)) > 20),
firsts AS (SELECT * FROM (SELECT el.*, row_number() OVER (PARTITION BY segment, coalesce(person_id::VARCHAR, '#' || response_id::VARCHAR)
                          ORDER BY pos) AS fp FROM el) WHERE fp = 1),
q AS (SELECT * FROM (SELECT firsts.*, row_number() OVER (PARTITION BY segment ORDER BY pos) AS rank FROM firsts) WHERE rank <= 3),
segs AS (SELECT DISTINCT segment FROM asg),
qst AS (SELECT segs.segment, count(q.response_id) AS k FROM segs LEFT JOIN q USING (segment) GROUP BY segs.segment)
SELECT q.segment, q.rank::INT AS rank, q.response_id, q.comments AS quote, CASE WHEN qst.k >= 3 THEN 'OK' ELSE 'SHORTFALL' END AS status
FROM q JOIN qst USING (segment)
UNION ALL
SELECT segment, 0, NULL, NULL, 'SHORTFALL' FROM qst WHERE k = 0
