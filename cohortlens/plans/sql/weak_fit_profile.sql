WITH
-- include aligned
, pool AS (SELECT * FROM al WHERE weak_fit),
dist AS (SELECT p.segment, avg(5.0 / 9 * sqrt((z1 - p.cared_about) ^ 2 + (z2 - p.excited) ^ 2 + (z3 - p.helpful_info) ^ 2
                        + (z4 - p.trust_leadership) ^ 2 + (z5 - p.morale) ^ 2) / sqrt(5)
         + 4.0 / 9 * (coalesce(lower(trim(pool.business_unit)) <> lower(trim(p.business_unit)), true)::INT
                      + coalesce(lower(trim(pool.job_level)) <> lower(trim(p.job_level)), true)::INT
                      + coalesce(lower(trim(pool.flsa)) <> lower(trim(p.flsa)), true)::INT
                      + coalesce(lower(trim(pool.tenure)) <> lower(trim(p.tenure)), true)::INT) / 4.0) AS d
         FROM pool, model p GROUP BY p.segment),
agg AS (SELECT count(*) AS pool_n, (SELECT count(*) FROM al) AS kept, avg(i1) a1, avg(i2) a2, avg(i3) a3, avg(i4) a4, avg(i5) a5,
               stddev_samp(i1) s1, stddev_samp(i2) s2, stddev_samp(i3) s3, stddev_samp(i4) s4, stddev_samp(i5) s5 FROM pool)
SELECT pool_n, CASE WHEN pool_n > 0 THEN pool_n / kept END AS pool_share,
       CASE WHEN pool_n > 0 THEN MAP {'cared_about': a1, 'excited': a2, 'helpful_info': a3, 'trust_leadership': a4, 'morale': a5} END AS item_means,
       CASE WHEN pool_n > 0 THEN MAP {'cared_about': s1, 'excited': s2, 'helpful_info': s3, 'trust_leadership': s4, 'morale': s5} END AS item_sds,
       CASE WHEN pool_n > 0 THEN (SELECT list(d ORDER BY segment) FROM dist) END AS mean_distance
FROM agg
