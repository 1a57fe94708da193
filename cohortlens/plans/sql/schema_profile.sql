WITH
-- include responses
, p AS (
  SELECT 'response_id' AS column_name, 'id' AS role, true AS present, count(*) - count(response_id) AS null_count,
         count(DISTINCT response_id) AS distinct_count FROM r
  UNION ALL
  SELECT 'person_id' AS column_name, 'id' AS role, true AS present, count(*) - count(person_id) AS null_count,
         count(DISTINCT person_id) AS distinct_count FROM r
  UNION ALL
  SELECT 'team_id' AS column_name, 'id' AS role, true AS present, count(*) - count(team_id) AS null_count,
         count(DISTINCT team_id) AS distinct_count FROM r
  UNION ALL
  SELECT 'wave' AS column_name, 'wave' AS role, true AS present, count(*) - count(wave) AS null_count,
         count(DISTINCT wave) AS distinct_count FROM r
  UNION ALL
  SELECT 'submitted_at' AS column_name, 'time' AS role, true AS present, count(*) - count(submitted_at) AS null_count,
         count(DISTINCT submitted_at) AS distinct_count FROM r
  UNION ALL
  SELECT 'received_at' AS column_name, 'time' AS role, true AS present, count(*) - count(received_at) AS null_count,
         count(DISTINCT received_at) AS distinct_count FROM r
  UNION ALL
  SELECT 'business_unit' AS column_name, 'categorical' AS role, true AS present, count(*) - count(business_unit) AS null_count,
         count(DISTINCT business_unit) AS distinct_count FROM r
  UNION ALL
  SELECT 'job_level' AS column_name, 'categorical' AS role, true AS present, count(*) - count(job_level) AS null_count,
         count(DISTINCT job_level) AS distinct_count FROM r
  UNION ALL
  SELECT 'flsa' AS column_name, 'categorical' AS role, true AS present, count(*) - count(flsa) AS null_count,
         count(DISTINCT flsa) AS distinct_count FROM r
  UNION ALL
  SELECT 'tenure' AS column_name, 'categorical' AS role, true AS present, count(*) - count(tenure) AS null_count,
         count(DISTINCT tenure) AS distinct_count FROM r
  UNION ALL
  SELECT 'cared_about' AS column_name, 'item' AS role, true AS present, count(*) - count(cared_about) AS null_count,
         count(DISTINCT cared_about) AS distinct_count FROM r
  UNION ALL
  SELECT 'excited' AS column_name, 'item' AS role, true AS present, count(*) - count(excited) AS null_count,
         count(DISTINCT excited) AS distinct_count FROM r
  UNION ALL
  SELECT 'helpful_info' AS column_name, 'item' AS role, true AS present, count(*) - count(helpful_info) AS null_count,
         count(DISTINCT helpful_info) AS distinct_count FROM r
  UNION ALL
  SELECT 'trust_leadership' AS column_name, 'item' AS role, true AS present, count(*) - count(trust_leadership) AS null_count,
         count(DISTINCT trust_leadership) AS distinct_count FROM r
  UNION ALL
  SELECT 'morale' AS column_name, 'item' AS role, true AS present, count(*) - count(morale) AS null_count,
         count(DISTINCT morale) AS distinct_count FROM r
  UNION ALL
  SELECT 'attention_check_1' AS column_name, 'check' AS role, true AS present, count(*) - count(attention_check_1) AS null_count,
         count(DISTINCT attention_check_1) AS distinct_count FROM r
  UNION ALL
  SELECT 'attention_check_2' AS column_name, 'check' AS role, true AS present, count(*) - count(attention_check_2) AS null_count,
         count(DISTINCT attention_check_2) AS distinct_count FROM r
  UNION ALL
  SELECT 'duration_s' AS column_name, 'duration' AS role, true AS present, count(*) - count(duration_s) AS null_count,
         count(DISTINCT duration_s) AS distinct_count FROM r
  UNION ALL
  SELECT 'comments' AS column_name, 'text' AS role, true AS present, count(*) - count(comments) AS null_count,
         count(DISTINCT comments) AS distinct_count FROM r
)
SELECT column_name, role, present, null_count, distinct_count,
       CASE WHEN role = 'categorical' THEN distinct_count < 2 OR distinct_count > 20 ELSE false END AS level_flag
FROM p
