WITH
-- include aligned
, grp AS (SELECT 'pool' AS grp, business_unit, job_level, flsa, tenure FROM al WHERE weak_fit
          UNION ALL SELECT 'baseline', business_unit, job_level, flsa, tenure FROM r WHERE wave = 1),
glv AS (SELECT grp, column_name, CASE WHEN level IS NULL OR trim(level) = '' THEN 'unknown' ELSE lower(trim(level)) END AS level
        FROM (SELECT grp, 'business_unit' AS column_name, business_unit AS level FROM grp
              UNION ALL SELECT grp, 'job_level', job_level FROM grp UNION ALL SELECT grp, 'flsa', flsa FROM grp
              UNION ALL SELECT grp, 'tenure', tenure FROM grp)),
gcnt AS (SELECT column_name, level, grp, count(*) AS o FROM glv GROUP BY ALL),
grow AS (SELECT column_name, level, sum(o) AS rn FROM gcnt GROUP BY ALL),
gcol AS (SELECT column_name, grp, sum(o) AS cn FROM gcnt GROUP BY ALL),
gtot AS (SELECT column_name, sum(o) AS n, count(DISTINCT level) AS r_, count(DISTINCT grp) AS c_ FROM gcnt GROUP BY ALL),
ggrid AS (SELECT grow.column_name, grow.level, gcol.grp, grow.rn * gcol.cn / gtot.n AS e, coalesce(gcnt.o, 0) AS o,
                 (gtot.r_ - 1) * (gtot.c_ - 1) AS dof
          FROM grow JOIN gcol USING (column_name) JOIN gtot USING (column_name)
          LEFT JOIN gcnt ON gcnt.column_name = grow.column_name AND gcnt.level = grow.level AND gcnt.grp = gcol.grp),
gadj AS (SELECT *, o + CASE WHEN dof = 1 THEN least(0.5, abs(e - o)) * sign(e - o) ELSE 0 END AS oa FROM ggrid),
gchi AS (SELECT column_name, sum((oa - e) ^ 2 / e) AS chi2, any_value(dof)::INT AS dof FROM gadj GROUP BY column_name),
gp AS (SELECT column_name, CASE WHEN dof <= 0 THEN NULL WHEN chi2 <= 0 THEN 1.0
                      ELSE greatest(0.0, 1 - exp((dof / 2.0) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2.0 + 1))
                                   * list_sum(list_transform(range(0, 20000),
                                       lambda k: exp(k * ln(chi2 / 2) - lgamma(dof / 2.0 + k + 1) + lgamma(dof / 2.0 + 1)))))
                 END AS p FROM gchi),
sh AS (SELECT column_name, level,
              coalesce(sum(o) FILTER (WHERE grp = 'pool') / nullif(sum(sum(o) FILTER (WHERE grp = 'pool')) OVER (PARTITION BY column_name), 0), 0.0) AS pool_share,
              coalesce(sum(o) FILTER (WHERE grp = 'baseline') / nullif(sum(sum(o) FILTER (WHERE grp = 'baseline')) OVER (PARTITION BY column_name), 0), 0.0) AS baseline_share
       FROM gcnt GROUP BY column_name, level)
SELECT sh.column_name, level, pool_share, baseline_share, gp.p, coalesce(gp.p < 0.01, false) AS significant,
       CASE WHEN baseline_share > 0 THEN pool_share / baseline_share END AS ratio,
       coalesce(gp.p < 0.01 AND pool_share / nullif(baseline_share, 0) > 1.5, false) AS over
FROM sh LEFT JOIN gp USING (column_name)
