WITH
-- include followup_z
,
-- include model
SELECT fz.response_id, p.segment,
       5.0 / 9 * sqrt((z1 - p.cared_about) ^ 2 + (z2 - p.excited) ^ 2 + (z3 - p.helpful_info) ^ 2
                      + (z4 - p.trust_leadership) ^ 2 + (z5 - p.morale) ^ 2) / sqrt(5)
       + 4.0 / 9 * (coalesce(lower(trim(fz.business_unit)) <> lower(trim(p.business_unit)), true)::INT
                    + coalesce(lower(trim(fz.job_level)) <> lower(trim(p.job_level)), true)::INT
                    + coalesce(lower(trim(fz.flsa)) <> lower(trim(p.flsa)), true)::INT
                    + coalesce(lower(trim(fz.tenure)) <> lower(trim(p.tenure)), true)::INT) / 4.0 AS distance
FROM fz, model p
WHERE z1 IS NOT NULL AND z2 IS NOT NULL AND z3 IS NOT NULL AND z4 IS NOT NULL AND z5 IS NOT NULL
