WITH
-- include assigned
, lv AS (SELECT segment, column_name, CASE WHEN level IS NULL OR trim(level) = '' THEN 'unknown' ELSE lower(trim(level)) END AS level
         FROM (UNPIVOT (SELECT segment, business_unit, job_level, flsa, tenure FROM asg)
               ON business_unit, job_level, flsa, tenure INTO NAME column_name VALUE level)),
c AS (SELECT segment, column_name, level, count(*) AS c FROM lv GROUP BY ALL),
sz AS (SELECT segment, count(*) AS segment_n FROM asg GROUP BY segment)
SELECT c.segment, column_name, level, CASE WHEN c >= 5 THEN c END AS n, c < 5 AS suppressed, segment_n,
       segment_n < 30 AS small_segment FROM c JOIN sz USING (segment)
