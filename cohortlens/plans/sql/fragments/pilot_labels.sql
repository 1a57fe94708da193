pcost AS (SELECT zs.response_id, p.segment,
                 (z_cared_about - p.cared_about) ^ 2 + (z_excited - p.excited) ^ 2 + (z_helpful_info - p.helpful_info) ^ 2
                 + (z_trust_leadership - p.trust_leadership) ^ 2 + (z_morale - p.morale) ^ 2
                 + p.gamma * ((lower(trim(zs.business_unit)) <> lower(trim(p.business_unit)))::INT
                              + (lower(trim(zs.job_level)) <> lower(trim(p.job_level)))::INT
                              + (lower(trim(zs.flsa)) <> lower(trim(p.flsa)))::INT
                              + (lower(trim(zs.tenure)) <> lower(trim(p.tenure)))::INT) AS cost
          FROM zs, pilot p),
pbest AS (SELECT response_id, segment AS pilot_segment FROM (
            SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY cost, segment) AS rn FROM pcost) WHERE rn = 1),
both_l AS (SELECT asg.response_id, asg.segment, pbest.pilot_segment FROM asg JOIN pbest USING (response_id))
