WITH
-- include silhouette
,
-- include centroid_only
,
-- include pilot_labels
, ct AS (SELECT segment, pilot_segment, count(*)::DOUBLE AS n FROM both_l GROUP BY ALL),
ar AS (SELECT (SELECT sum(n * (n - 1) / 2) FROM ct) AS ix,
              (SELECT sum(m * (m - 1) / 2) FROM (SELECT sum(n) AS m FROM ct GROUP BY segment)) AS sa,
              (SELECT sum(m * (m - 1) / 2) FROM (SELECT sum(n) AS m FROM ct GROUP BY pilot_segment)) AS sb,
              (SELECT sum(n) FROM ct) AS n),
ari AS (SELECT CASE WHEN (sa + sb) / 2 - sa * sb / (n * (n - 1) / 2) = 0 THEN 1.0
                    ELSE (ix - sa * sb / (n * (n - 1) / 2)) / ((sa + sb) / 2 - sa * sb / (n * (n - 1) / 2)) END AS ari FROM ar),
core AS (SELECT min(c) AS min_core FROM (SELECT asg.segment, count(*) FILTER (WHERE NOT outlier) AS c
                                         FROM asg JOIN outl USING (response_id) GROUP BY asg.segment)),
chars AS (SELECT avg(length(trim(comments, E' \t\n\r\f\x0b'))) FILTER (WHERE comments IS NOT NULL AND trim(comments, E' \t\n\r\f\x0b') <> '') AS mean_comment_chars FROM asg),
o AS (SELECT (SELECT avg(s) FROM sil) AS overall_s, min_core, mean_comment_chars, ari FROM core, chars, ari)
SELECT overall_s, min_core, mean_comment_chars, ari,
       CASE WHEN overall_s < -0.2 OR min_core < 5 OR coalesce(mean_comment_chars <= 50, true) THEN 'FAIL'
            WHEN ari < 0 THEN 'WARN' ELSE 'OK' END AS status
FROM o
