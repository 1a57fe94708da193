WITH
-- include aligned
,
-- include assigned_core
, per AS (SELECT m.segment, count(al.response_id) AS n, count(*) FILTER (WHERE al.weak_fit) AS weak_n,
                 avg(al.distance) AS mean_distance FROM model m LEFT JOIN al ON al.segment = m.segment GROUP BY m.segment),
bn AS (SELECT segment, count(*) AS baseline_n FROM asg GROUP BY segment),
tot AS (SELECT (SELECT count(*) FROM al) AS tf, (SELECT count(*) FROM asg) AS tb,
               (SELECT count(*) FILTER (WHERE weak_fit) FROM al) AS tw, (SELECT avg(distance) FROM al) AS td),
rows_ AS (SELECT per.segment, n, weak_n, mean_distance, coalesce(bn.baseline_n, 0) AS baseline_n FROM per LEFT JOIN bn USING (segment)
          UNION ALL SELECT NULL, tf, tw, td, tb FROM tot)
SELECT segment, n, weak_n, CASE WHEN n > 0 THEN 100.0 * weak_n / n END AS weak_pct, mean_distance, baseline_n,
       coalesce(abs(n / tf - baseline_n / tb) / (baseline_n / tb) > 0.30, false) AS moved,
       coalesce(100.0 * tw / tf > 40, false) AS halt
FROM rows_, tot
