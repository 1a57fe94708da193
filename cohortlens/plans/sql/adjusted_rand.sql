WITH
-- include assigned
,
-- include pilot_labels
, ct AS (SELECT segment, pilot_segment, count(*)::DOUBLE AS n FROM both_l GROUP BY ALL),
s AS (SELECT (SELECT sum(n * (n - 1) / 2) FROM ct) AS ix,
             (SELECT sum(m * (m - 1) / 2) FROM (SELECT sum(n) AS m FROM ct GROUP BY segment)) AS sa,
             (SELECT sum(m * (m - 1) / 2) FROM (SELECT sum(n) AS m FROM ct GROUP BY pilot_segment)) AS sb,
             (SELECT sum(n) FROM ct) AS n),
a AS (SELECT n, CASE WHEN (sa + sb) / 2 - sa * sb / (n * (n - 1) / 2) = 0 THEN 1.0
                     ELSE (ix - sa * sb / (n * (n - 1) / 2)) / ((sa + sb) / 2 - sa * sb / (n * (n - 1) / 2)) END AS ari FROM s)
SELECT n::BIGINT AS n, ari, CASE WHEN ari > 0.65 THEN 'STRONG' WHEN ari > 0.30 THEN 'MODERATE' ELSE 'WEAK' END AS band FROM a
