-- include responses
,
-- include model
, long_v AS (
  SELECT response_id, wave, pos, v FROM r,
  (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(pos)) q,
  LATERAL (SELECT CASE q.pos WHEN 1 THEN r.cared_about WHEN 2 THEN r.excited WHEN 3 THEN r.helpful_info
                  WHEN 4 THEN r.trust_leadership WHEN 5 THEN r.morale END AS v) x
), runs_skip AS (
  SELECT r.response_id, coalesce(max(len), 0) AS run_skip FROM r LEFT JOIN (
    SELECT response_id, count(*) AS len FROM (
      SELECT response_id, v, row_number() OVER (PARTITION BY response_id ORDER BY pos)
             - row_number() OVER (PARTITION BY response_id, v ORDER BY pos) AS isl
      FROM long_v WHERE v IS NOT NULL) GROUP BY response_id, v, isl) s ON r.response_id = s.response_id
  GROUP BY r.response_id
), sdv AS (
  SELECT response_id, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd FROM long_v GROUP BY response_id
), kept AS (
  SELECT r.* FROM r JOIN runs_skip USING (response_id) JOIN sdv USING (response_id)
  WHERE NOT (runs_skip.run_skip >= 4 AND coalesce(sdv.sd < 0.2, false))
), bst AS (
  SELECT avg(cared_about) m1, stddev_samp(cared_about) s1, avg(excited) m2, stddev_samp(excited) s2,
         avg(helpful_info) m3, stddev_samp(helpful_info) s3, avg(trust_leadership) m4, stddev_samp(trust_leadership) s4,
         avg(morale) m5, stddev_samp(morale) s5 FROM kept WHERE wave = 1
), fmed AS (
  SELECT median(cared_about::DOUBLE) d1, median(excited::DOUBLE) d2, median(helpful_info::DOUBLE) d3,
         median(trust_leadership::DOUBLE) d4, median(morale::DOUBLE) d5 FROM kept WHERE wave = 2
), fol AS (
  SELECT kept.*, coalesce(cared_about::DOUBLE, d1) AS i1, coalesce(excited::DOUBLE, d2) AS i2,
         coalesce(helpful_info::DOUBLE, d3) AS i3, coalesce(trust_leadership::DOUBLE, d4) AS i4,
         coalesce(morale::DOUBLE, d5) AS i5 FROM kept, fmed WHERE wave = 2
), fz AS (
  SELECT fol.*, CASE WHEN s1 = 0 THEN i1 ELSE (i1 - m1) / s1 END AS z1, CASE WHEN s2 = 0 THEN i2 ELSE (i2 - m2) / s2 END AS z2,
         CASE WHEN s3 = 0 THEN i3 ELSE (i3 - m3) / s3 END AS z3, CASE WHEN s4 = 0 THEN i4 ELSE (i4 - m4) / s4 END AS z4,
         CASE WHEN s5 = 0 THEN i5 ELSE (i5 - m5) / s5 END AS z5 FROM fol, bst
), fdist AS (
  SELECT fz.response_id, p.segment,
         5.0 / 9 * sqrt((z1 - p.cared_about) ^ 2 + (z2 - p.excited) ^ 2 + (z3 - p.helpful_info) ^ 2
                        + (z4 - p.trust_leadership) ^ 2 + (z5 - p.morale) ^ 2) / sqrt(5)
         + 4.0 / 9 * (coalesce(lower(trim(fz.business_unit)) <> lower(trim(p.business_unit)), true)::INT
                      + coalesce(lower(trim(fz.job_level)) <> lower(trim(p.job_level)), true)::INT
                      + coalesce(lower(trim(fz.flsa)) <> lower(trim(p.flsa)), true)::INT
                      + coalesce(lower(trim(fz.tenure)) <> lower(trim(p.tenure)), true)::INT) / 4.0 AS distance
  FROM fz, model p
), al AS (
  SELECT fz.*, d.segment, d.distance, d.distance > 0.35 AS weak_fit FROM fz JOIN (
    SELECT response_id, segment, distance FROM (
      SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY distance, segment) AS rn FROM fdist) WHERE rn = 1
  ) d USING (response_id)
)
