WITH
-- include assigned
,
-- include pilot_labels
, ct AS (SELECT segment, pilot_segment, count(*) AS n FROM both_l GROUP BY ALL),
sh AS (SELECT *, n / sum(n) OVER (PARTITION BY segment) AS row_share,
              row_number() OVER (PARTITION BY segment ORDER BY n DESC, pilot_segment) = 1 AS dominant FROM ct)
SELECT segment, pilot_segment, n, row_share, dominant,
       CASE WHEN max(CASE WHEN dominant THEN row_share END) OVER (PARTITION BY segment) >= 0.5 THEN 'STRONG' ELSE 'WEAK' END AS alignment
FROM sh
