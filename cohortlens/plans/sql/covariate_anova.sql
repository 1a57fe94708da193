WITH
-- include assigned
, x AS (SELECT segment, duration_s::DOUBLE AS v FROM asg WHERE duration_s IS NOT NULL),
per AS (SELECT segment, count(*) AS ng, avg(v) AS mg, sum(v * v) - count(*) * avg(v) * avg(v) AS ssw FROM x GROUP BY segment),
tot AS (SELECT count(*) AS n, avg(v) AS m, count(DISTINCT v) AS nd FROM x),
s AS (SELECT tot.n, tot.nd, count(*) AS g, sum(per.ng * (per.mg - tot.m) ^ 2) AS ssb,
             (SELECT sum((v - mg) ^ 2) FROM x JOIN per USING (segment)) AS ssw FROM per, tot GROUP BY tot.n, tot.nd),
f AS (SELECT n, g, CASE WHEN nd >= 10 AND ssw > 0 AND g > 1 AND n > g THEN (ssb / (g - 1)) / (ssw / (n - g)) END AS f,
             (g - 1) AS d1, (n - g) AS d2 FROM s),
-- Upper F tail I_x(d2/2, d1/2), x = d2 / (d2 + d1 F), summed as the incomplete-beta series on the smaller of x and 1 - x.
z AS (SELECT *, d2 / (d2 + d1 * f) AS xx FROM f),
w AS (SELECT *, CASE WHEN xx <= 0.5 THEN d2 / 2.0 ELSE d1 / 2.0 END AS pa, CASE WHEN xx <= 0.5 THEN d1 / 2.0 ELSE d2 / 2.0 END AS qb,
             CASE WHEN xx <= 0.5 THEN xx ELSE 1 - xx END AS zz FROM z),
ib AS (SELECT *, exp(pa * ln(zz) + qb * ln(1 - zz) - ln(pa) - (lgamma(pa) + lgamma(qb) - lgamma(pa + qb)))
                 * list_sum(list_transform(range(0, 20000), lambda k: exp(lgamma(pa + qb + k) - lgamma(pa + qb) - lgamma(pa + 1 + k)
                                                                           + lgamma(pa + 1) + k * ln(zz)))) AS iz FROM w)
SELECT 'duration_s' AS column_name, n, f, d1::INT AS df1, d2::INT AS df2,
       CASE WHEN f IS NULL THEN NULL WHEN f <= 0 THEN 1.0 WHEN xx <= 0.5 THEN iz ELSE 1 - iz END AS p
FROM ib
