-- include assigned
, lv AS (SELECT segment, column_name, CASE WHEN level IS NULL OR trim(level) = '' THEN 'unknown' ELSE lower(trim(level)) END AS level
         FROM (SELECT segment, 'business_unit' AS column_name, business_unit AS level FROM asg
               UNION ALL SELECT segment, 'job_level', job_level FROM asg UNION ALL SELECT segment, 'flsa', flsa FROM asg
               UNION ALL SELECT segment, 'tenure', tenure FROM asg)),
cnt AS (SELECT column_name, level, segment, count(*) AS o FROM lv GROUP BY ALL),
rows_ AS (SELECT column_name, level, sum(o) AS rn FROM cnt GROUP BY ALL),
cols_ AS (SELECT column_name, segment, sum(o) AS cn FROM cnt GROUP BY ALL),
tot AS (SELECT column_name, sum(o) AS n, count(DISTINCT level) AS r, count(DISTINCT segment) AS c FROM cnt GROUP BY ALL),
grid AS (SELECT rows_.column_name, rows_.level, cols_.segment, rows_.rn, cols_.cn, coalesce(cnt.o, 0) AS o, tot.n, tot.r, tot.c
         FROM rows_ JOIN cols_ USING (column_name) JOIN tot USING (column_name)
         LEFT JOIN cnt ON cnt.column_name = rows_.column_name AND cnt.level = rows_.level AND cnt.segment = cols_.segment),
terms AS (SELECT *, rn * cn / n AS e, (r - 1) * (c - 1) AS dof FROM grid),
adj AS (SELECT *, o + CASE WHEN dof = 1 THEN least(0.5, abs(e - o)) * sign(e - o) ELSE 0 END AS oa FROM terms),
chi AS (SELECT column_name, any_value(n) AS n, sum((oa - e) ^ 2 / e) AS chi2, any_value(dof)::INT AS dof, any_value(r) AS r,
               any_value(c) AS c FROM adj GROUP BY column_name),
-- Upper chi-square tail: 1 - P(dof/2, chi2/2), the regularised lower gamma function summed as a series.
pv AS (SELECT *, CASE WHEN dof <= 0 THEN NULL WHEN chi2 <= 0 THEN 1.0
                      ELSE greatest(0.0, 1 - exp((dof / 2.0) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2.0 + 1))
                                   * list_sum(list_transform(range(0, 20000),
                                       lambda k: exp(k * ln(chi2 / 2) - lgamma(dof / 2.0 + k + 1) + lgamma(dof / 2.0 + 1)))))
                 END AS p FROM chi)
