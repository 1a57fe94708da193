WITH
-- include assigned
,
-- include centroid_only
, zc AS (SELECT segment, avg(z_cared_about) c1, avg(z_excited) c2, avg(z_helpful_info) c3, avg(z_trust_leadership) c4,
                avg(z_morale) c5 FROM asg GROUP BY segment),
zd AS (SELECT asg.response_id, asg.segment,
              sqrt((z_cared_about - c1) ^ 2 + (z_excited - c2) ^ 2 + (z_helpful_info - c3) ^ 2 + (z_trust_leadership - c4) ^ 2
                   + (z_morale - c5) ^ 2) AS distance FROM asg JOIN zc USING (segment))
SELECT segment, rank::INT AS rank, response_id, distance FROM (
  SELECT zd.*, row_number() OVER (PARTITION BY segment ORDER BY distance, response_id) AS rank
  FROM zd JOIN outl USING (response_id) WHERE NOT outlier) WHERE rank <= 3
