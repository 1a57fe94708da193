scope AS (SELECT * FROM r WHERE wave = 1 AND cared_about IS NOT NULL AND excited IS NOT NULL
            AND helpful_info IS NOT NULL AND trust_leadership IS NOT NULL AND morale IS NOT NULL
            AND business_unit IS NOT NULL AND job_level IS NOT NULL AND flsa IS NOT NULL AND tenure IS NOT NULL),
st AS (SELECT avg(cared_about) m1, stddev_pop(cared_about) s1, avg(excited) m2, stddev_pop(excited) s2,
              avg(helpful_info) m3, stddev_pop(helpful_info) s3, avg(trust_leadership) m4, stddev_pop(trust_leadership) s4,
              avg(morale) m5, stddev_pop(morale) s5 FROM scope),
zs AS (SELECT scope.*,
              CASE WHEN s1 = 0 THEN 0.0 ELSE (cared_about - m1) / s1 END AS z_cared_about,
              CASE WHEN s2 = 0 THEN 0.0 ELSE (excited - m2) / s2 END AS z_excited,
              CASE WHEN s3 = 0 THEN 0.0 ELSE (helpful_info - m3) / s3 END AS z_helpful_info,
              CASE WHEN s4 = 0 THEN 0.0 ELSE (trust_leadership - m4) / s4 END AS z_trust_leadership,
              CASE WHEN s5 = 0 THEN 0.0 ELSE (morale - m5) / s5 END AS z_morale FROM scope, st),
costs AS (SELECT zs.response_id, p.segment,
                 (z_cared_about - p.cared_about) ^ 2 + (z_excited - p.excited) ^ 2 + (z_helpful_info - p.helpful_info) ^ 2
                 + (z_trust_leadership - p.trust_leadership) ^ 2 + (z_morale - p.morale) ^ 2
                 + p.gamma * ((lower(trim(zs.business_unit)) <> lower(trim(p.business_unit)))::INT
                              + (lower(trim(zs.job_level)) <> lower(trim(p.job_level)))::INT
                              + (lower(trim(zs.flsa)) <> lower(trim(p.flsa)))::INT
                              + (lower(trim(zs.tenure)) <> lower(trim(p.tenure)))::INT) AS cost
          FROM zs, model p),
best AS (SELECT response_id, segment, cost FROM (
           SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY cost, segment) AS rn FROM costs) WHERE rn = 1),
asg AS (SELECT zs.*, best.segment, best.cost FROM zs JOIN best USING (response_id))
