WITH
-- include assigned
, lv AS (SELECT response_id, lower(trim(business_unit)) AS business_unit, lower(trim(job_level)) AS job_level,
                lower(trim(flsa)) AS flsa, lower(trim(tenure)) AS tenure FROM scope),
n AS (SELECT count(*)::DOUBLE AS n FROM lv),
d AS (SELECT lv.*, ((SELECT count(*) FROM lv x WHERE x.business_unit = lv.business_unit)
                  + (SELECT count(*) FROM lv x WHERE x.job_level = lv.job_level)
                  + (SELECT count(*) FROM lv x WHERE x.flsa = lv.flsa)
                  + (SELECT count(*) FROM lv x WHERE x.tenure = lv.tenure)) / (4 * (SELECT n FROM n)) AS density FROM lv),
s1 AS (SELECT * FROM d ORDER BY density DESC, response_id LIMIT 1),
s2 AS (SELECT d.* FROM d, s1 ORDER BY d.density * ((d.business_unit <> s1.business_unit)::INT + (d.job_level <> s1.job_level)::INT
                                                   + (d.flsa <> s1.flsa)::INT + (d.tenure <> s1.tenure)::INT) DESC, d.response_id LIMIT 1),
s3 AS (SELECT d.* FROM d, s1, s2 ORDER BY least(
         d.density * ((d.business_unit <> s1.business_unit)::INT + (d.job_level <> s1.job_level)::INT + (d.flsa <> s1.flsa)::INT + (d.tenure <> s1.tenure)::INT),
         d.density * ((d.business_unit <> s2.business_unit)::INT + (d.job_level <> s2.job_level)::INT + (d.flsa <> s2.flsa)::INT + (d.tenure <> s2.tenure)::INT))
         DESC, d.response_id LIMIT 1)
SELECT 1 AS seed_rank, response_id, business_unit, job_level, flsa, tenure FROM s1
UNION ALL SELECT 2, response_id, business_unit, job_level, flsa, tenure FROM s2
UNION ALL SELECT 3, response_id, business_unit, job_level, flsa, tenure FROM s3
