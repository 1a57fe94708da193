WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id),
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
ent AS (
  SELECT response_id, -sum(f * ln(f + 1e-12)) / ln(5) AS entropy FROM (
    SELECT response_id, coalesce(v, -999) AS vv, count(*) / 5.0 AS f FROM long_v GROUP BY response_id, vv)
  GROUP BY response_id
),
att AS (
  SELECT response_id, wave,
         (CASE WHEN attention_check_1 = 4 THEN 0 ELSE 1 END) + (CASE WHEN attention_check_2 = 2 THEN 0 ELSE 1 END) AS failures
  FROM r
),
maha_stats AS (
  SELECT wave, avg(cared_about) AS m0, avg(excited) AS m1, avg(helpful_info) AS m2, avg(trust_leadership) AS m3, avg(morale) AS m4,
         covar_samp(cared_about, cared_about) + 0.000001 AS S00, covar_samp(excited, cared_about) AS S10, covar_samp(excited, excited) + 0.000001 AS S11, covar_samp(helpful_info, cared_about) AS S20, covar_samp(helpful_info, excited) AS S21, covar_samp(helpful_info, helpful_info) + 0.000001 AS S22, covar_samp(trust_leadership, cared_about) AS S30, covar_samp(trust_leadership, excited) AS S31, covar_samp(trust_leadership, helpful_info) AS S32, covar_samp(trust_leadership, trust_leadership) + 0.000001 AS S33, covar_samp(morale, cared_about) AS S40, covar_samp(morale, excited) AS S41, covar_samp(morale, helpful_info) AS S42, covar_samp(morale, trust_leadership) AS S43, covar_samp(morale, morale) + 0.000001 AS S44
  FROM r WHERE cared_about IS NOT NULL AND excited IS NOT NULL AND helpful_info IS NOT NULL AND trust_leadership IS NOT NULL AND morale IS NOT NULL GROUP BY wave HAVING count(*) >= 2
), maha_chol AS (
  SELECT *, sqrt(S00) AS L00, (S10) / L00 AS L10, (S20) / L00 AS L20, (S30) / L00 AS L30, (S40) / L00 AS L40, sqrt(S11 - L10*L10) AS L11, (S21 - L20*L10) / L11 AS L21, (S31 - L30*L10) / L11 AS L31, (S41 - L40*L10) / L11 AS L41, sqrt(S22 - L20*L20 - L21*L21) AS L22, (S32 - L30*L20 - L31*L21) / L22 AS L32, (S42 - L40*L20 - L41*L21) / L22 AS L42, sqrt(S33 - L30*L30 - L31*L31 - L32*L32) AS L33, (S43 - L40*L30 - L41*L31 - L42*L32) / L33 AS L43, sqrt(S44 - L40*L40 - L41*L41 - L42*L42 - L43*L43) AS L44 FROM maha_stats
), maha AS (
  SELECT r.response_id,
         CASE WHEN NOT (r.cared_about IS NOT NULL AND r.excited IS NOT NULL AND r.helpful_info IS NOT NULL AND r.trust_leadership IS NOT NULL AND r.morale IS NOT NULL) THEN 0.0
              ELSE sqrt(y0*y0 + y1*y1 + y2*y2 + y3*y3 + y4*y4) END AS distance
  FROM (SELECT r.response_id, r.wave, r.cared_about, r.excited, r.helpful_info, r.trust_leadership, r.morale, ((r.cared_about - c.m0)) / c.L00 AS y0, ((r.excited - c.m1) - c.L10*y0) / c.L11 AS y1, ((r.helpful_info - c.m2) - c.L20*y0 - c.L21*y1) / c.L22 AS y2, ((r.trust_leadership - c.m3) - c.L30*y0 - c.L31*y1 - c.L32*y2) / c.L33 AS y3, ((r.morale - c.m4) - c.L40*y0 - c.L41*y1 - c.L42*y2 - c.L43*y3) / c.L44 AS y4
        FROM r LEFT JOIN maha_chol c ON r.wave = c.wave) r
),
flags AS (
  SELECT r.*, att.failures >= 1 AS attention, rb.run_break > 3 AS longstring,
         coalesce(sdv.sd < 0.2, false) AS variability, coalesce(maha.distance > 3.8841, false) AS mahalanobis,
         ent.entropy < 0.28 AS entropy_flag
  FROM r JOIN att USING (response_id) JOIN runs_break rb USING (response_id) JOIN sdv USING (response_id)
         LEFT JOIN maha USING (response_id) JOIN ent USING (response_id)
), careless AS (
  SELECT *, attention::INT + longstring::INT + variability::INT + mahalanobis::INT + entropy_flag::INT AS n_flags,
         attention::INT + longstring::INT + variability::INT + mahalanobis::INT + entropy_flag::INT >= 2 AS removed
  FROM flags
)
SELECT response_id, wave, attention, longstring, variability, mahalanobis, entropy_flag AS entropy, n_flags::INT AS n_flags, removed FROM careless
