WITH
-- include followup_z
,
-- include model
, pairs AS (
  SELECT fz.response_id, p.segment, [z1, z2, z3, z4, z5] AS a,
         [p.cared_about, p.excited, p.helpful_info, p.trust_leadership, p.morale] AS b,
         (coalesce(lower(trim(fz.business_unit)) <> lower(trim(p.business_unit)), true)::INT
          + coalesce(lower(trim(fz.job_level)) <> lower(trim(p.job_level)), true)::INT
          + coalesce(lower(trim(fz.flsa)) <> lower(trim(p.flsa)), true)::INT
          + coalesce(lower(trim(fz.tenure)) <> lower(trim(p.tenure)), true)::INT) / 4.0 AS mis
  FROM fz, model p
  WHERE z1 IS NOT NULL AND z2 IS NOT NULL AND z3 IS NOT NULL AND z4 IS NOT NULL AND z5 IS NOT NULL
), shifted AS (
  SELECT response_id, segment, mis,
         list_transform(a, lambda x: x - list_min(a) + 1e-10) AS pa, list_transform(b, lambda x: x - list_min(b) + 1e-10) AS pb
  FROM pairs
), dist AS (
  SELECT response_id, segment, mis, list_transform(pa, lambda x: x / list_sum(pa)) AS p, list_transform(pb, lambda x: x / list_sum(pb)) AS q
  FROM shifted
), js AS (
  SELECT response_id, segment, mis,
         sqrt(greatest(list_sum(list_transform(range(1, 6), lambda i: p[i] * ln(p[i] / ((p[i] + q[i]) / 2))
                                                          + q[i] * ln(q[i] / ((p[i] + q[i]) / 2)))) / 2, 0.0)) AS jsd
  FROM dist
)
SELECT response_id, segment, jsd, 5.0 / 9 * jsd + 4.0 / 9 * mis AS distance FROM js
