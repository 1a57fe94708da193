-- Persona replies parsed as in parse_model_replies (DuckDB's JSON check is slightly more lenient).
WITH ws AS (SELECT chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
              || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
              || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
              || chr(8239) || chr(8287) || chr(12288) AS chars),
t AS (SELECT reply_id, kind, trim(raw_text, ws.chars) AS t FROM model_replies, ws),
c AS (SELECT reply_id, kind, t, regexp_extract(t, '(?s)\[.*\]') AS span FROM t),
p AS (SELECT reply_id, kind, CASE WHEN json_valid(t) THEN t WHEN span <> '' AND json_valid(span) THEN span END AS parsed FROM c),
obj AS (SELECT reply_id, parsed::JSON AS j FROM p WHERE kind = 'persona' AND parsed IS NOT NULL AND json_type(parsed::JSON) = 'OBJECT')
SELECT reply_id,
       CASE WHEN json_type(j, '$.cluster_id') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(j, '$.cluster_id')::BIGINT END::INT AS cluster_id,
       CASE WHEN json_type(j, '$.persona_name') = 'VARCHAR' THEN json_extract_string(j, '$.persona_name') END AS persona_name,
       CASE WHEN json_type(j, '$.size') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(j, '$.size')::BIGINT END AS size,
       CASE WHEN json_type(j, '$.pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(j, '$.pct')::DOUBLE END AS pct,
       CASE WHEN json_type(j, '$.statistical_fingerprint.cared_about.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(j, '$.statistical_fingerprint.cared_about.value')::DOUBLE END AS cared_about_value,
       CASE WHEN json_type(j, '$.statistical_fingerprint.cared_about.direction') = 'VARCHAR' THEN json_extract_string(j, '$.statistical_fingerprint.cared_about.direction') END AS cared_about_direction,
       CASE WHEN json_type(j, '$.statistical_fingerprint.excited.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(j, '$.statistical_fingerprint.excited.value')::DOUBLE END AS excited_value,
       CASE WHEN json_type(j, '$.statistical_fingerprint.excited.direction') = 'VARCHAR' THEN json_extract_string(j, '$.statistical_fingerprint.excited.direction') END AS excited_direction,
       CASE WHEN json_type(j, '$.statistical_fingerprint.helpful_info.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(j, '$.statistical_fingerprint.helpful_info.value')::DOUBLE END AS helpful_info_value,
       CASE WHEN json_type(j, '$.statistical_fingerprint.helpful_info.direction') = 'VARCHAR' THEN json_extract_string(j, '$.statistical_fingerprint.helpful_info.direction') END AS helpful_info_direction,
       CASE WHEN json_type(j, '$.statistical_fingerprint.trust_leadership.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(j, '$.statistical_fingerprint.trust_leadership.value')::DOUBLE END AS trust_leadership_value,
       CASE WHEN json_type(j, '$.statistical_fingerprint.trust_leadership.direction') = 'VARCHAR' THEN json_extract_string(j, '$.statistical_fingerprint.trust_leadership.direction') END AS trust_leadership_direction,
       CASE WHEN json_type(j, '$.statistical_fingerprint.morale.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(j, '$.statistical_fingerprint.morale.value')::DOUBLE END AS morale_value,
       CASE WHEN json_type(j, '$.statistical_fingerprint.morale.direction') = 'VARCHAR' THEN json_extract_string(j, '$.statistical_fingerprint.morale.direction') END AS morale_direction,
       CASE WHEN json_type(j, '$.demographic_mode.business_unit') = 'VARCHAR' THEN json_extract_string(j, '$.demographic_mode.business_unit') END AS mode_business_unit,
       CASE WHEN json_type(j, '$.demographic_mode.job_level') = 'VARCHAR' THEN json_extract_string(j, '$.demographic_mode.job_level') END AS mode_job_level,
       CASE WHEN json_type(j, '$.policy_mismatches') IS NULL THEN '' WHEN json_type(j, '$.policy_mismatches') = 'ARRAY' AND json_array_length(j, '$.policy_mismatches') = 0 THEN '' WHEN json_type(j, '$.policy_mismatches') = 'ARRAY' AND list_bool_and(list_transform(json_extract(j, '$.policy_mismatches[*]'), lambda e: json_type(e) = 'VARCHAR')) THEN array_to_string(list_transform(json_extract(j, '$.policy_mismatches[*]'), lambda e: e ->> '$'), '; ') END AS mismatches,
       CASE WHEN json_type(j, '$.policy_mismatches') IS NULL THEN 0 WHEN json_type(j, '$.policy_mismatches') = 'ARRAY' AND json_array_length(j, '$.policy_mismatches') = 0 THEN 0 WHEN json_type(j, '$.policy_mismatches') = 'ARRAY' AND list_bool_and(list_transform(json_extract(j, '$.policy_mismatches[*]'), lambda e: json_type(e) = 'VARCHAR')) THEN json_array_length(j, '$.policy_mismatches')::INT END AS n_mismatches
FROM obj
