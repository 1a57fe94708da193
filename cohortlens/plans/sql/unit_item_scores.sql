WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses WHERE wave = 1 ORDER BY response_id),
long_v AS (
  SELECT response_id, pos, v FROM r,
  (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(pos)) q,
  LATERAL (SELECT CASE q.pos WHEN 1 THEN r.cared_about WHEN 2 THEN r.excited WHEN 3 THEN r.helpful_info WHEN 4 THEN r.trust_leadership WHEN 5 THEN r.morale END AS v) x
),
runs_break AS (
  SELECT response_id, max(len) AS run_break FROM (
    SELECT response_id, count(*) AS len FROM (
      SELECT response_id, v, pos,
             CASE WHEN v IS NULL THEN -pos ELSE pos - row_number() OVER (PARTITION BY response_id, v ORDER BY pos) END AS isl
      FROM long_v) GROUP BY response_id, v, isl) GROUP BY response_id
), runs_skip AS (
  SELECT r.response_id, coalesce(max(len), 0) AS run_skip FROM r LEFT JOIN (
    SELECT response_id, count(*) AS len FROM (
      SELECT response_id, v,
             row_number() OVER (PARTITION BY response_id ORDER BY pos)
             - row_number() OVER (PARTITION BY response_id, v ORDER BY pos) AS isl
      FROM long_v WHERE v IS NOT NULL) GROUP BY response_id, v, isl) s ON r.response_id = s.response_id
  GROUP BY r.response_id
),
sdv AS (
  SELECT response_id, count(v) AS answered, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd
  FROM long_v GROUP BY response_id
),
two AS (
  SELECT r.* FROM r JOIN runs_skip USING (response_id) JOIN sdv USING (response_id)
  WHERE NOT (runs_skip.run_skip >= 4 AND coalesce(sdv.sd < 0.2, false))
),
m AS (SELECT median(cared_about::DOUBLE) AS md_cared_about, median(excited::DOUBLE) AS md_excited, median(helpful_info::DOUBLE) AS md_helpful_info, median(trust_leadership::DOUBLE) AS md_trust_leadership, median(morale::DOUBLE) AS md_morale FROM two),
f AS (SELECT two.business_unit, coalesce(two.cared_about::DOUBLE, m.md_cared_about) AS cared_about, coalesce(two.excited::DOUBLE, m.md_excited) AS excited, coalesce(two.helpful_info::DOUBLE, m.md_helpful_info) AS helpful_info, coalesce(two.trust_leadership::DOUBLE, m.md_trust_leadership) AS trust_leadership, coalesce(two.morale::DOUBLE, m.md_morale) AS morale FROM two, m),
s AS (SELECT avg(cared_about) AS mu_cared_about, stddev_pop(cared_about) AS sd_cared_about, avg(excited) AS mu_excited, stddev_pop(excited) AS sd_excited, avg(helpful_info) AS mu_helpful_info, stddev_pop(helpful_info) AS sd_helpful_info, avg(trust_leadership) AS mu_trust_leadership, stddev_pop(trust_leadership) AS sd_trust_leadership, avg(morale) AS mu_morale, stddev_pop(morale) AS sd_morale FROM f),
z AS (SELECT CASE WHEN business_unit IS NULL OR trim(business_unit) = '' THEN 'unknown' ELSE lower(trim(business_unit)) END AS business_unit,
             CASE WHEN sd_cared_about = 0 THEN 0.0 ELSE (cared_about - mu_cared_about) / sd_cared_about END AS z_cared_about, CASE WHEN sd_excited = 0 THEN 0.0 ELSE (excited - mu_excited) / sd_excited END AS z_excited, CASE WHEN sd_helpful_info = 0 THEN 0.0 ELSE (helpful_info - mu_helpful_info) / sd_helpful_info END AS z_helpful_info, CASE WHEN sd_trust_leadership = 0 THEN 0.0 ELSE (trust_leadership - mu_trust_leadership) / sd_trust_leadership END AS z_trust_leadership, CASE WHEN sd_morale = 0 THEN 0.0 ELSE (morale - mu_morale) / sd_morale END AS z_morale FROM f, s)
SELECT business_unit, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       avg(z_cared_about) AS z_cared_about, avg(z_excited) AS z_excited, avg(z_helpful_info) AS z_helpful_info, avg(z_trust_leadership) AS z_trust_leadership, avg(z_morale) AS z_morale
FROM z GROUP BY business_unit
