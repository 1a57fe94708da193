WITH
-- include upload
SELECT source_file, line_no, reason,
       CASE reason WHEN 'submitted_at' THEN raw_submitted_at WHEN 'cared_about' THEN raw_cared_about WHEN 'excited' THEN raw_excited
                   WHEN 'helpful_info' THEN raw_helpful_info WHEN 'trust_leaders' THEN raw_trust_leaders WHEN 'morale' THEN raw_morale
                   WHEN 'attention_check_1' THEN raw_attention_check_1 WHEN 'attention_check_2' THEN raw_attention_check_2
                   ELSE raw_duration_s END AS bad_value
FROM chk WHERE reason IS NOT NULL
