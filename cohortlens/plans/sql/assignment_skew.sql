WITH
-- include association
, segs AS (SELECT segment FROM model),
lvls AS (SELECT DISTINCT column_name, level FROM lv),
g AS (SELECT lvls.column_name, lvls.level, segs.segment, coalesce(cnt.o, 0) AS o FROM lvls CROSS JOIN segs
      LEFT JOIN cnt ON cnt.column_name = lvls.column_name AND cnt.level = lvls.level AND cnt.segment = segs.segment),
sh AS (SELECT *, o / sum(o) OVER (PARTITION BY column_name, level) AS share FROM g),
k AS (SELECT count(*) AS k FROM segs)
SELECT sh.column_name, sh.level, sh.segment, share, coalesce(pv.p < 0.05, false) AS significant,
       CASE WHEN coalesce(pv.p < 0.05, false) AND share > 1.2 / k.k THEN 'over'
            WHEN coalesce(pv.p < 0.05, false) AND share < 0.8 / k.k THEN 'under' END AS skew
FROM sh LEFT JOIN pv USING (column_name), k
