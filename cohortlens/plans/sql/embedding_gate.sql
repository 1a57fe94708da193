WITH lens AS (SELECT len(vector) AS l, count(*) AS c FROM passage_vectors WHERE vector IS NOT NULL GROUP BY 1),
mode AS (SELECT arg_max(l, (c, l)) AS m FROM lens),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE vector IS NULL) AS n_null,
             count(*) FILTER (WHERE vector IS NOT NULL AND list_bool_or(list_transform(vector, lambda x: isnan(x)))) AS n_nan,
             count(*) FILTER (WHERE vector IS NOT NULL AND len(vector) <> (SELECT m FROM mode)) AS wrong_length
      FROM passage_vectors)
SELECT n, n_null, n_nan, CASE WHEN n > 0 THEN 100.0 * (n_null + n_nan) / n ELSE 0.0 END AS bad_pct, wrong_length,
       CASE WHEN n_null + n_nan = 0 THEN 'PASS' WHEN 100.0 * (n_null + n_nan) / n <= 5 THEN 'EXCLUDE' ELSE 'HALT' END AS status
FROM s
