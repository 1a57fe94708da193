WITH
-- include silhouette
SELECT segment, count(*) AS n, avg(s) AS mean_s, 100.0 * avg((s < 0)::INT) AS pct_negative,
       CASE WHEN avg(s) > 0.70 THEN 'EXCELLENT' WHEN avg(s) > 0.50 THEN 'GOOD' WHEN avg(s) > 0.25 THEN 'FAIR' ELSE 'POOR' END AS band,
       'euclidean' AS metric
FROM sil GROUP BY ROLLUP (segment)
