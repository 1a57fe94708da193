WITH
-- include items_long
, s AS (SELECT wave, item, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
               quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
        FROM il GROUP BY wave, item)
SELECT *, CASE WHEN mean > 3.1 THEN 'above' WHEN mean < 2.9 THEN 'below' ELSE 'near' END AS position,
       mean = min(mean) OVER (PARTITION BY wave) AS lowest FROM s
