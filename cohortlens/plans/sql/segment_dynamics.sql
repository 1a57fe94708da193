WITH
-- include assigned
, lv AS (SELECT segment, column_name, lower(trim(level)) AS level FROM (UNPIVOT (SELECT segment, business_unit, job_level, flsa,
           tenure FROM asg) ON business_unit, job_level, flsa, tenure INTO NAME column_name VALUE level)),
modes AS (SELECT segment, column_name, arg_min(level, (-n, level)) AS mode FROM (
            SELECT segment, column_name, level, count(*) AS n FROM lv GROUP BY ALL) GROUP BY ALL),
g AS (SELECT segment, avg(z_cared_about) AS a1, avg(z_excited) AS a2, avg(z_helpful_info) AS a3,
             avg(z_trust_leadership) AS a4, avg(z_morale) AS a5 FROM asg GROUP BY segment),
pairs AS (SELECT x.segment AS segment_a, y.segment AS segment_b,
                 list_filter([CASE WHEN abs(x.a1 - y.a1) > 1.5 THEN 'cared_about' END, CASE WHEN abs(x.a2 - y.a2) > 1.5 THEN 'excited' END,
                              CASE WHEN abs(x.a3 - y.a3) > 1.5 THEN 'helpful_info' END,
                              CASE WHEN abs(x.a4 - y.a4) > 1.5 THEN 'trust_leadership' END,
                              CASE WHEN abs(x.a5 - y.a5) > 1.5 THEN 'morale' END], lambda v: v IS NOT NULL) AS polarised_items,
                 sqrt(((x.a1 - y.a1) ^ 2 + (x.a2 - y.a2) ^ 2 + (x.a3 - y.a3) ^ 2 + (x.a4 - y.a4) ^ 2 + (x.a5 - y.a5) ^ 2) / 5) AS attitude_distance
          FROM g x JOIN g y ON x.segment < y.segment),
dem AS (SELECT a.segment AS segment_a, b.segment AS segment_b, avg((a.mode IS DISTINCT FROM b.mode)::INT) AS demographic_distance
        FROM modes a JOIN modes b ON a.column_name = b.column_name AND a.segment < b.segment GROUP BY ALL)
SELECT segment_a, segment_b, polarised_items, len(polarised_items) > 0 AS polarised, attitude_distance, demographic_distance,
       demographic_distance > 0.5 AND attitude_distance < 0.1 AS convergent
FROM pairs JOIN dem USING (segment_a, segment_b)
