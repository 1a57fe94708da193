-- include responses
, il AS (SELECT wave, item, v::DOUBLE AS v FROM (UNPIVOT (SELECT wave, cared_about, excited, helpful_info, trust_leadership, morale FROM r)
         ON cared_about, excited, helpful_info, trust_leadership, morale INTO NAME item VALUE v) WHERE v IS NOT NULL)
