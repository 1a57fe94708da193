WITH
-- include responses
, l AS (SELECT response_id, wave, item, v FROM (UNPIVOT (SELECT response_id, wave, cared_about::DOUBLE AS cared_about,
          excited::DOUBLE AS excited, helpful_info::DOUBLE AS helpful_info, trust_leadership::DOUBLE AS trust_leadership,
          morale::DOUBLE AS morale FROM r) ON cared_about, excited, helpful_info, trust_leadership, morale
          INTO NAME item VALUE v) ),
full_l AS (SELECT r.response_id, r.wave, i.item, l.v FROM r
           CROSS JOIN (VALUES ('cared_about'), ('excited'), ('helpful_info'), ('trust_leadership'), ('morale')) i(item)
           LEFT JOIN l ON l.response_id = r.response_id AND l.item = i.item),
g AS (SELECT a.wave, a.item AS item_a, b.item AS item_b, avg(b.v) FILTER (WHERE a.v IS NULL) AS mean_when_missing,
             avg(b.v) FILTER (WHERE a.v IS NOT NULL) AS mean_when_present
      FROM full_l a JOIN full_l b ON a.response_id = b.response_id AND a.item <> b.item GROUP BY ALL)
SELECT *, abs(mean_when_missing - mean_when_present) AS gap,
       coalesce(abs(mean_when_missing - mean_when_present) > 0.5, false) AS flagged FROM g
