WITH
-- include responses
, s AS (SELECT wave, count(*) AS n, count(*) FILTER (WHERE cared_about IS NOT NULL AND excited IS NOT NULL
          AND helpful_info IS NOT NULL AND trust_leadership IS NOT NULL AND morale IS NOT NULL) AS complete
        FROM r GROUP BY wave)
SELECT wave, n, complete,
       CASE WHEN n >= 500 THEN 500 WHEN n >= 300 THEN 300 WHEN n >= 200 THEN 200 WHEN n >= 100 THEN 100 ELSE 0 END AS tier,
       n / 9.0 AS per_feature, n / 9.0 < 10 AS low_per_feature, complete / 125.0 AS per_param,
       complete / 125.0 < 5 AS low_per_param, 100.0 * (n - complete) / n AS incomplete_pct,
       CASE WHEN 100.0 * (n - complete) / n <= 5 THEN 'OK' WHEN 100.0 * (n - complete) / n <= 20 THEN 'WARN'
            ELSE 'HIGH' END AS incomplete_band
FROM s
