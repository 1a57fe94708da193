WITH
-- include assigned
, g AS (SELECT segment, avg(z_cared_about) AS cared_about, avg(z_excited) AS excited, avg(z_helpful_info) AS helpful_info,
               avg(z_trust_leadership) AS trust_leadership, avg(z_morale) AS morale FROM asg GROUP BY segment),
d AS (SELECT model.segment,
        CASE WHEN g.cared_about > 0.5 THEN 'High' WHEN g.cared_about < -0.5 THEN 'Low' WHEN g.cared_about IS NOT NULL THEN 'Moderate' END AS d1,
        CASE WHEN g.excited > 0.5 THEN 'High' WHEN g.excited < -0.5 THEN 'Low' WHEN g.excited IS NOT NULL THEN 'Moderate' END AS d2,
        CASE WHEN g.helpful_info > 0.5 THEN 'High' WHEN g.helpful_info < -0.5 THEN 'Low' WHEN g.helpful_info IS NOT NULL THEN 'Moderate' END AS d3,
        CASE WHEN g.trust_leadership > 0.5 THEN 'High' WHEN g.trust_leadership < -0.5 THEN 'Low' WHEN g.trust_leadership IS NOT NULL THEN 'Moderate' END AS d4,
        CASE WHEN g.morale > 0.5 THEN 'High' WHEN g.morale < -0.5 THEN 'Low' WHEN g.morale IS NOT NULL THEN 'Moderate' END AS d5,
        g.segment IS NULL AS empty
      FROM model LEFT JOIN g ON g.segment = model.segment),
parts AS (SELECT *, list_filter([CASE WHEN d1 <> 'Moderate' THEN d1 || '-cared_about' END,
                                 CASE WHEN d2 <> 'Moderate' THEN d2 || '-excited' END,
                                 CASE WHEN d3 <> 'Moderate' THEN d3 || '-helpful_info' END,
                                 CASE WHEN d4 <> 'Moderate' THEN d4 || '-trust_leadership' END,
                                 CASE WHEN d5 <> 'Moderate' THEN d5 || '-morale' END], lambda x: x IS NOT NULL) AS lst FROM d)
SELECT segment, CASE WHEN empty THEN 'Empty profile' WHEN len(lst) = 0 THEN 'Moderate-All' ELSE array_to_string(lst, ' / ') END AS label,
       ((d1 = 'High')::INT + (d2 = 'High')::INT + (d3 = 'High')::INT + (d4 = 'High')::INT + (d5 = 'High')::INT)::INT AS n_high,
       ((d1 = 'Low')::INT + (d2 = 'Low')::INT + (d3 = 'Low')::INT + (d4 = 'Low')::INT + (d5 = 'Low')::INT)::INT AS n_low,
       CASE WHEN NOT empty THEN MAP {'cared_about': d1, 'excited': d2, 'helpful_info': d3, 'trust_leadership': d4, 'morale': d5} END AS directions
FROM parts
