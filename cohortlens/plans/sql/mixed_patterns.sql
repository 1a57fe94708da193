WITH
-- include assigned
, g AS (SELECT segment, avg(z_cared_about) AS a1, avg(z_excited) AS a2, avg(z_helpful_info) AS a3,
               avg(z_trust_leadership) AS a4, avg(z_morale) AS a5 FROM asg GROUP BY segment),
hl AS (SELECT segment,
              list_filter([CASE WHEN a1 > 0.5 THEN 'cared_about' END, CASE WHEN a2 > 0.5 THEN 'excited' END,
                           CASE WHEN a3 > 0.5 THEN 'helpful_info' END, CASE WHEN a4 > 0.5 THEN 'trust_leadership' END,
                           CASE WHEN a5 > 0.5 THEN 'morale' END], lambda x: x IS NOT NULL) AS highs,
              list_filter([CASE WHEN a1 < -0.5 THEN 'cared_about' END, CASE WHEN a2 < -0.5 THEN 'excited' END,
                           CASE WHEN a3 < -0.5 THEN 'helpful_info' END, CASE WHEN a4 < -0.5 THEN 'trust_leadership' END,
                           CASE WHEN a5 < -0.5 THEN 'morale' END], lambda x: x IS NOT NULL) AS lows FROM g)
SELECT segment, highs, lows, 'High: ' || array_to_string(highs, ', ') || ' + Low: ' || array_to_string(lows, ', ') AS pattern
FROM hl WHERE len(highs) > 0 AND len(lows) > 0
