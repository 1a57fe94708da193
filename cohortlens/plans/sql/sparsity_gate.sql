WITH
-- include responses
SELECT wave, column_name, n, missing, missing / n AS missing_share, missing / n > 0.20 AS sparse FROM (
  SELECT wave, count(*) AS n,
         count(*) FILTER (WHERE business_unit IS NULL OR regexp_matches(business_unit, '^[ \t\n\r\f]*$')) AS business_unit,
         count(*) FILTER (WHERE job_level IS NULL OR regexp_matches(job_level, '^[ \t\n\r\f]*$')) AS job_level,
         count(*) FILTER (WHERE flsa IS NULL OR regexp_matches(flsa, '^[ \t\n\r\f]*$')) AS flsa,
         count(*) FILTER (WHERE tenure IS NULL OR regexp_matches(tenure, '^[ \t\n\r\f]*$')) AS tenure,
         count(*) FILTER (WHERE cared_about IS NULL) AS cared_about, count(*) FILTER (WHERE excited IS NULL) AS excited,
         count(*) FILTER (WHERE helpful_info IS NULL) AS helpful_info,
         count(*) FILTER (WHERE trust_leadership IS NULL) AS trust_leadership, count(*) FILTER (WHERE morale IS NULL) AS morale,
         count(*) FILTER (WHERE attention_check_1 IS NULL) AS attention_check_1,
         count(*) FILTER (WHERE attention_check_2 IS NULL) AS attention_check_2,
         count(*) FILTER (WHERE comments IS NULL OR regexp_matches(comments, '^[ \t\n\r\f]*$')) AS comments
  FROM r GROUP BY wave
) UNPIVOT (missing FOR column_name IN (business_unit, job_level, flsa, tenure, cared_about, excited, helpful_info,
                                      trust_leadership, morale, attention_check_1, attention_check_2, comments))
