WITH
-- include upload
SELECT source_file, line_no, response_ref,
       CASE WHEN regexp_full_match(person_ref, '[0-9]+') THEN TRY_CAST(person_ref AS BIGINT) END AS person_id,
       TRY_CAST(NULLIF(regexp_extract(team_code, '^T([0-9]+)$', 1), '') AS BIGINT) AS team_id, 3 AS wave, t_ts AS submitted_at,
       business_unit, job_level, flsa, tenure, vals[1] AS cared_about, vals[2] AS excited, vals[3] AS helpful_info,
       vals[4] AS trust_leadership, vals[5] AS morale, vals[6] AS attention_check_1, vals[7] AS attention_check_2,
       vals[8] AS duration_s,
       CASE WHEN length(cm) >= 2 AND starts_with(cm, '"') AND ends_with(cm, '"') THEN substr(cm, 2, length(cm) - 2) ELSE cm END AS comments
FROM chk WHERE reason IS NULL
