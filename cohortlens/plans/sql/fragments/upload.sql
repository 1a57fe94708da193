u AS (SELECT DISTINCT ON (source_file, line_no) * FROM followup_upload ORDER BY source_file, line_no),
c AS (SELECT source_file, line_no, submitted_at AS raw_submitted_at, cared_about AS raw_cared_about, excited AS raw_excited,
             helpful_info AS raw_helpful_info, trust_leaders AS raw_trust_leaders, morale AS raw_morale,
             attention_check_1 AS raw_attention_check_1, attention_check_2 AS raw_attention_check_2, duration_s AS raw_duration_s,
             CASE WHEN lower(trim(response_ref)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(response_ref) END AS response_ref,
             CASE WHEN lower(trim(person_ref)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(person_ref) END AS person_ref,
             CASE WHEN lower(trim(team_code)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(team_code) END AS team_code,
             CASE WHEN lower(trim(submitted_at)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(submitted_at) END AS ts,
             CASE WHEN lower(trim(business_unit)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(business_unit) END AS business_unit,
             CASE WHEN lower(trim(level)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(level) END AS job_level,
             CASE WHEN lower(trim(flsa)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(flsa) END AS flsa,
             CASE WHEN lower(trim(tenure)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(tenure) END AS tenure,
             CASE WHEN lower(trim(cared_about)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(cared_about) END AS x1,
             CASE WHEN lower(trim(excited)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(excited) END AS x2,
             CASE WHEN lower(trim(helpful_info)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(helpful_info) END AS x3,
             CASE WHEN lower(trim(trust_leaders)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(trust_leaders) END AS x4,
             CASE WHEN lower(trim(morale)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(morale) END AS x5,
             CASE WHEN lower(trim(attention_check_1)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(attention_check_1) END AS x6,
             CASE WHEN lower(trim(attention_check_2)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(attention_check_2) END AS x7,
             CASE WHEN lower(trim(duration_s)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(duration_s) END AS x8,
             CASE WHEN lower(trim(comments)) IN ('', 'na', 'n/a') THEN NULL ELSE trim(comments) END AS cm
      FROM u),
t AS (SELECT c.*,
             CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ')
                  WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(ts, '%Y-%m-%d %H:%M')
                  WHEN regexp_full_match(ts, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(ts, '%d/%m/%Y %H:%M') END AS t_ts,
             list_transform([x1, x2, x3, x4, x5, x6, x7, x8],
                            lambda x: CASE WHEN regexp_full_match(x, '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(x, '^([0-9]+)', 1) AS INT) END) AS vals,
             [x1, x2, x3, x4, x5, x6, x7, x8] AS raws
      FROM c),
v AS (SELECT t.*,
             list_transform(range(1, 9), lambda i: raws[i] IS NULL OR (vals[i] IS NOT NULL AND (i = 8 OR vals[i] BETWEEN 1 AND 5))) AS ok
      FROM t),
chk AS (SELECT v.*, CASE WHEN t_ts IS NULL THEN 'submitted_at' WHEN NOT ok[1] THEN 'cared_about' WHEN NOT ok[2] THEN 'excited'
                         WHEN NOT ok[3] THEN 'helpful_info' WHEN NOT ok[4] THEN 'trust_leaders' WHEN NOT ok[5] THEN 'morale'
                         WHEN NOT ok[6] THEN 'attention_check_1' WHEN NOT ok[7] THEN 'attention_check_2'
                         WHEN NOT ok[8] THEN 'duration_s' END AS reason FROM v)
