WITH
-- include ks
, clv AS (SELECT wave, column_name, CASE WHEN level IS NULL OR trim(level) = '' THEN 'unknown' ELSE lower(trim(level)) END AS level
          FROM (SELECT wave, 'business_unit' AS column_name, business_unit AS level FROM r WHERE wave IN (1, 2)
                UNION ALL SELECT wave, 'job_level', job_level FROM r WHERE wave IN (1, 2)
                UNION ALL SELECT wave, 'flsa', flsa FROM r WHERE wave IN (1, 2)
                UNION ALL SELECT wave, 'tenure', tenure FROM r WHERE wave IN (1, 2))),
ccnt AS (SELECT column_name, level, wave, count(*) AS o FROM clv GROUP BY ALL),
crow AS (SELECT column_name, level, sum(o) AS rn FROM ccnt GROUP BY ALL),
ccol AS (SELECT column_name, wave, sum(o) AS cn FROM ccnt GROUP BY ALL),
ctot AS (SELECT column_name, sum(o) AS n, count(DISTINCT level) AS r_, count(DISTINCT wave) AS c_ FROM ccnt GROUP BY ALL),
cgrid AS (SELECT crow.column_name, crow.level, ccol.wave, crow.rn * ccol.cn / ctot.n AS e, coalesce(ccnt.o, 0) AS o,
                 (ctot.r_ - 1) * (ctot.c_ - 1) AS dof
          FROM crow JOIN ccol USING (column_name) JOIN ctot USING (column_name)
          LEFT JOIN ccnt ON ccnt.column_name = crow.column_name AND ccnt.level = crow.level AND ccnt.wave = ccol.wave),
cadj AS (SELECT *, o + CASE WHEN dof = 1 THEN least(0.5, abs(e - o)) * sign(e - o) ELSE 0 END AS oa FROM cgrid),
cchi AS (SELECT column_name, sum((oa - e) ^ 2 / e) AS chi2, any_value(dof)::INT AS dof FROM cadj GROUP BY column_name),
cp AS (SELECT *, CASE WHEN dof <= 0 THEN NULL WHEN chi2 <= 0 THEN 1.0
                      ELSE greatest(0.0, 1 - exp((dof / 2.0) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2.0 + 1))
                                   * list_sum(list_transform(range(0, 20000),
                                       lambda k: exp(k * ln(chi2 / 2) - lgamma(dof / 2.0 + k + 1) + lgamma(dof / 2.0 + 1)))))
                 END AS p FROM cchi),
nd AS (SELECT (SELECT count(*) FILTER (WHERE coalesce(p < 0.01, false)) FROM cp)
              + (SELECT count(*) FILTER (WHERE coalesce(p < 0.01, false)) FROM p) AS k)
SELECT column_name, chi2, dof, cp.p, coalesce(cp.p < 0.01, false) AS drift, nd.k > 4.5 AS many_drift FROM cp, nd
