WITH
-- include items_long
, st AS (SELECT item, avg(v) FILTER (WHERE wave = 1) AS m1, avg(v) FILTER (WHERE wave = 2) AS m2,
                stddev_samp(v) FILTER (WHERE wave = 1) AS s1, stddev_samp(v) FILTER (WHERE wave = 2) AS s2 FROM il GROUP BY item),
cb AS (SELECT DISTINCT construct_id, construct_name, item FROM codebook),
c AS (SELECT construct_id, any_value(construct_name) AS construct_name, avg(m1) AS mean_1, avg(m2) AS mean_2, avg(s1) AS s1,
             avg(s2) AS s2 FROM cb LEFT JOIN st USING (item) GROUP BY construct_id),
d AS (SELECT *, CASE WHEN sqrt((s1 ^ 2 + s2 ^ 2) / 2) = 0 THEN 0.0 ELSE (mean_2 - mean_1) / sqrt((s1 ^ 2 + s2 ^ 2) / 2) END AS d FROM c)
SELECT construct_id, construct_name, mean_1, mean_2, d,
       CASE WHEN abs(d) < 0.2 THEN 'negligible' WHEN abs(d) < 0.5 THEN 'small' WHEN abs(d) < 0.8 THEN 'medium' ELSE 'large' END AS band,
       row_number() OVER (ORDER BY abs(d) DESC, construct_id)::INT AS rank
FROM d
