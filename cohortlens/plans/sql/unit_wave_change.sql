WITH
-- include responses
, u AS (SELECT CASE WHEN business_unit IS NULL OR trim(business_unit) = '' THEN 'unknown'
                    ELSE lower(trim(business_unit)) END AS business_unit, wave, cared_about, excited, helpful_info,
               trust_leadership, morale FROM r WHERE wave IN (1, 2)),
l AS (UNPIVOT u ON cared_about, excited, helpful_info, trust_leadership, morale INTO NAME item VALUE v),
units AS (SELECT DISTINCT business_unit FROM u),
items AS (SELECT * FROM (VALUES ('cared_about'), ('excited'), ('helpful_info'), ('trust_leadership'), ('morale')) t(item)),
g AS (SELECT business_unit, item, count(v) FILTER (WHERE wave = 1) AS n1, count(v) FILTER (WHERE wave = 2) AS n2,
             avg(v) FILTER (WHERE wave = 1) AS mean_1, avg(v) FILTER (WHERE wave = 2) AS mean_2 FROM l GROUP BY ALL)
SELECT units.business_unit, items.item, coalesce(n1, 0) AS n1, coalesce(n2, 0) AS n2, mean_1, mean_2,
       mean_2 - mean_1 AS change
FROM units CROSS JOIN items LEFT JOIN g ON g.business_unit = units.business_unit AND g.item = items.item
