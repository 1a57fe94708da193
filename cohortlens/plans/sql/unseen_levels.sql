WITH
-- include responses
, l AS (SELECT wave, column_name, lower(trim(level)) AS level FROM (UNPIVOT (SELECT wave, business_unit, job_level, flsa,
          tenure FROM r) ON business_unit, job_level, flsa, tenure INTO NAME column_name VALUE level)
        WHERE level IS NOT NULL AND trim(level) <> '')
SELECT column_name, level, count(*) AS n_followup FROM l WHERE wave = 2
  AND (column_name, level) NOT IN (SELECT (column_name, level) FROM l WHERE wave = 1)
GROUP BY column_name, level
