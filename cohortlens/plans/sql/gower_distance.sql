WITH
-- include assigned
, rg AS (SELECT max(z_cared_about) - min(z_cared_about) r1, max(z_excited) - min(z_excited) r2,
                max(z_helpful_info) - min(z_helpful_info) r3, max(z_trust_leadership) - min(z_trust_leadership) r4,
                max(z_morale) - min(z_morale) r5 FROM asg)
SELECT asg.response_id, asg.segment,
       ((CASE WHEN r1 > 0 THEN abs(z_cared_about - p.cared_about) / r1 ELSE 0 END)
        + (CASE WHEN r2 > 0 THEN abs(z_excited - p.excited) / r2 ELSE 0 END)
        + (CASE WHEN r3 > 0 THEN abs(z_helpful_info - p.helpful_info) / r3 ELSE 0 END)
        + (CASE WHEN r4 > 0 THEN abs(z_trust_leadership - p.trust_leadership) / r4 ELSE 0 END)
        + (CASE WHEN r5 > 0 THEN abs(z_morale - p.morale) / r5 ELSE 0 END)
        + (lower(trim(asg.business_unit)) <> lower(trim(p.business_unit)))::INT
        + (lower(trim(asg.job_level)) <> lower(trim(p.job_level)))::INT
        + (lower(trim(asg.flsa)) <> lower(trim(p.flsa)))::INT + (lower(trim(asg.tenure)) <> lower(trim(p.tenure)))::INT) / 9.0 AS gower
FROM asg JOIN model p ON p.segment = asg.segment, rg
