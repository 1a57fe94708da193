WITH
-- include aligned
, lv AS (SELECT weak_fit, column_name, CASE WHEN level IS NULL OR trim(level) = '' THEN 'unknown' ELSE lower(trim(level)) END AS level
         FROM (SELECT weak_fit, 'business_unit' AS column_name, business_unit AS level FROM al
               UNION ALL SELECT weak_fit, 'job_level', job_level FROM al
               UNION ALL SELECT weak_fit, 'flsa', flsa FROM al UNION ALL SELECT weak_fit, 'tenure', tenure FROM al)),
g AS (SELECT column_name, level, count(*) AS n, count(*) FILTER (WHERE weak_fit) AS k FROM lv GROUP BY ALL),
s AS (SELECT column_name, level, coalesce(k / nullif(sum(k) OVER (PARTITION BY column_name), 0), 0.0) AS pool_share,
             n / sum(n) OVER (PARTITION BY column_name) AS overall_share FROM g)
SELECT *, pool_share / overall_share AS ratio, coalesce(pool_share / overall_share > 1.5, false) AS over FROM s
