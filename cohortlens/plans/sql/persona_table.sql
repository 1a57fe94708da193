WITH
-- include silhouette
,
-- include centroid_only
, card AS (SELECT sil.segment, CASE WHEN avg(s) > 0.50 THEN 'A' WHEN avg(s) > 0.25 THEN 'B' WHEN avg(s) > 0 THEN 'C' ELSE 'D' END AS grade,
                  100.0 * avg(outlier::INT) AS outlier_pct FROM sil JOIN outl USING (response_id) GROUP BY sil.segment),
lv AS (SELECT segment, column_name, lower(trim(level)) AS level FROM (UNPIVOT (SELECT segment, business_unit, job_level, flsa,
         tenure FROM asg) ON business_unit, job_level, flsa, tenure INTO NAME column_name VALUE level)),
modes AS (SELECT segment, column_name, arg_min(level, (-n, level)) AS mode FROM (
            SELECT segment, column_name, level, count(*) AS n FROM lv GROUP BY ALL) GROUP BY ALL),
g AS (SELECT segment, count(*) AS n, avg(z_cared_about) AS a1, avg(z_excited) AS a2, avg(z_helpful_info) AS a3,
             avg(z_trust_leadership) AS a4, avg(z_morale) AS a5 FROM asg GROUP BY segment),
items AS (SELECT segment, name, z, pos FROM g, LATERAL (VALUES ('cared_about', a1, 1), ('excited', a2, 2), ('helpful_info', a3, 3),
            ('trust_leadership', a4, 4), ('morale', a5, 5)) v(name, z, pos)),
hl AS (SELECT segment, coalesce(list(name ORDER BY z DESC, pos) FILTER (WHERE z > 0.5), []) AS high_items,
              coalesce(list(name ORDER BY z, pos) FILTER (WHERE z < -0.5), []) AS low_items FROM items GROUP BY segment),
mm AS (SELECT segment, map_from_entries(list(struct_pack(k := column_name, v := mode) ORDER BY
         CASE column_name WHEN 'business_unit' THEN 1 WHEN 'job_level' THEN 2 WHEN 'flsa' THEN 3 ELSE 4 END)) AS modes
       FROM modes GROUP BY segment)
SELECT g.segment, n, 100.0 * n / sum(n) OVER () AS pct, high_items, low_items, modes, grade, outlier_pct
FROM g JOIN hl USING (segment) JOIN mm USING (segment) JOIN card USING (segment)
