WITH
-- include centroid
, l AS (UNPIVOT (SELECT outlier, cared_about::DOUBLE AS cared_about, excited::DOUBLE AS excited, helpful_info::DOUBLE AS helpful_info,
          trust_leadership::DOUBLE AS trust_leadership, morale::DOUBLE AS morale FROM outl)
        ON cared_about, excited, helpful_info, trust_leadership, morale INTO NAME item VALUE v)
SELECT item, avg(v) FILTER (WHERE outlier) AS mean_outlier, avg(v) FILTER (WHERE NOT outlier) AS mean_rest,
       avg(v) FILTER (WHERE outlier) - avg(v) FILTER (WHERE NOT outlier) AS difference FROM l GROUP BY item
