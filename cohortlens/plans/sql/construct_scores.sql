WITH
-- include assigned
, g AS (SELECT segment, avg(z_cared_about) AS cared_about, avg(z_excited) AS excited, avg(z_helpful_info) AS helpful_info,
               avg(z_trust_leadership) AS trust_leadership, avg(z_morale) AS morale FROM asg GROUP BY segment),
l AS (UNPIVOT g ON cared_about, excited, helpful_info, trust_leadership, morale INTO NAME item VALUE z),
cb AS (SELECT DISTINCT construct_id, construct_name, item FROM codebook
       WHERE item IN ('cared_about', 'excited', 'helpful_info', 'trust_leadership', 'morale'))
SELECT segment, construct_id, any_value(construct_name) AS construct_name, count(*)::INT AS n_items, avg(z) AS score
FROM l JOIN cb USING (item) GROUP BY segment, construct_id
UNION ALL
SELECT segment, NULL, item, 1, z FROM l WHERE item NOT IN (SELECT item FROM cb)
