-- include items_long
, c AS (SELECT item, v, count(*) FILTER (WHERE wave = 1) AS ca, count(*) FILTER (WHERE wave = 2) AS cb
        FROM il WHERE wave IN (1, 2) GROUP BY ALL),
e AS (SELECT item, sum(ca) OVER (PARTITION BY item) AS n1, sum(cb) OVER (PARTITION BY item) AS n2,
             sum(ca) OVER (PARTITION BY item ORDER BY v ROWS UNBOUNDED PRECEDING) AS fa,
             sum(cb) OVER (PARTITION BY item ORDER BY v ROWS UNBOUNDED PRECEDING) AS fb FROM c),
d AS (SELECT item, any_value(n1) AS n1, any_value(n2) AS n2, max(abs(fa / n1 - fb / n2)) AS d FROM e GROUP BY item),
lam AS (SELECT *, d * sqrt(n1 * n2 / (n1 + n2)) AS lam FROM d),
p AS (SELECT item, n1, n2, d, lam,
             CASE WHEN lam = 0 THEN 1.0
                  ELSE least(1.0, greatest(0.0, 2 * (SELECT sum((CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END) * exp(-2 * j * j * lam * lam))
                                                   FROM range(1, 20001) t(j)))) END AS p FROM lam)
