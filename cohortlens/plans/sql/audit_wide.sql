WITH l AS (SELECT DISTINCT ON (entry_id) * FROM audit_log ORDER BY entry_id)
SELECT entry_id, logged_at, run_id, phase, agent, action, details['rows_in'] AS detail_rows_in,
       details['rows_out'] AS detail_rows_out, details['threshold'] AS detail_threshold, details['decision'] AS detail_decision,
       details['reviewer'] AS detail_reviewer, details['note'] AS detail_note, details['k'] AS detail_k,
       details['metric'] AS detail_metric
FROM l
