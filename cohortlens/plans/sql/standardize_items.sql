WITH
-- include responses
, b AS (SELECT * FROM r WHERE wave = 1),
st AS (SELECT avg(cared_about) m1, stddev_pop(cared_about) s1, avg(excited) m2, stddev_pop(excited) s2,
              avg(helpful_info) m3, stddev_pop(helpful_info) s3, avg(trust_leadership) m4, stddev_pop(trust_leadership) s4,
              avg(morale) m5, stddev_pop(morale) s5 FROM b)
SELECT response_id,
       CASE WHEN cared_about IS NULL THEN NULL WHEN s1 = 0 THEN 0.0 ELSE (cared_about - m1) / s1 END AS z_cared_about,
       CASE WHEN excited IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (excited - m2) / s2 END AS z_excited,
       CASE WHEN helpful_info IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (helpful_info - m3) / s3 END AS z_helpful_info,
       CASE WHEN trust_leadership IS NULL THEN NULL WHEN s4 = 0 THEN 0.0 ELSE (trust_leadership - m4) / s4 END AS z_trust_leadership,
       CASE WHEN morale IS NULL THEN NULL WHEN s5 = 0 THEN 0.0 ELSE (morale - m5) / s5 END AS z_morale
FROM b, st
