WITH
-- include silhouette
,
-- include centroid_only
SELECT sil.segment, count(*) AS n, avg(s) AS mean_s, 100.0 * avg((s < 0)::INT) AS pct_negative,
       100.0 * avg(outlier::INT) AS outlier_pct,
       CASE WHEN avg(s) > 0.50 THEN 'A' WHEN avg(s) > 0.25 THEN 'B' WHEN avg(s) > 0 THEN 'C' ELSE 'D' END AS grade
FROM sil JOIN outl USING (response_id) GROUP BY sil.segment
