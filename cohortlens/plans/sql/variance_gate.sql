WITH
-- include items_long
, every AS (SELECT DISTINCT wave, unnest(['cared_about', 'excited', 'helpful_info', 'trust_leadership', 'morale']) AS item FROM r)
SELECT wave, item, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd, min(v)::INT AS min, max(v)::INT AS max,
       count(DISTINCT v) AS distinct_values,
       coalesce(round(CASE WHEN count(v) >= 2 THEN stddev_samp(v) END, 4) < 0.5, true) AS excluded
FROM every LEFT JOIN il USING (wave, item) GROUP BY wave, item
