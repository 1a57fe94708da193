WITH
-- include items_long
, m AS (SELECT wave, item, avg(v) AS mu, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
        FROM il GROUP BY wave, item),
c AS (SELECT il.wave, il.item, avg((v - mu) ^ 2) AS m2, avg((v - mu) ^ 3) AS m3, avg((v - mu) ^ 4) AS m4,
             count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers, any_value(n) AS n,
             any_value(q1) AS q1, any_value(q3) AS q3
      FROM il JOIN m USING (wave, item) GROUP BY il.wave, il.item)
SELECT wave, item, CASE WHEN m2 > 0 THEN m3 / m2 ^ 1.5 END AS skew, CASE WHEN m2 > 0 THEN m4 / m2 ^ 2 - 3 END AS kurtosis,
       q1, q3, outliers, 100.0 * outliers / n AS outlier_pct,
       coalesce(m2 > 0 AND abs(m3 / m2 ^ 1.5) > 2, false) AS skew_flag,
       coalesce(m2 > 0 AND abs(m4 / m2 ^ 2 - 3) > 7, false) AS kurtosis_flag,
       coalesce(m2 > 0 AND 100.0 * outliers / n > 5, false) AS outlier_flag
FROM c
