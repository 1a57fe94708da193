WITH l AS (SELECT DISTINCT run_id, entry_id, logged_at, action, lower(phase) AS phase,
                  list_position(['ingest', 'discover', 'ground', 'narrate'], lower(phase)) AS step FROM audit_log),
e AS (SELECT a.run_id, a.phase, a.entry_id, a.logged_at,
             max({'at': d.logged_at, 'id': d.entry_id, 'action': d.action}).action IS DISTINCT FROM 'approved' AS uncovered
      FROM l a LEFT JOIN l d ON d.run_id = a.run_id AND d.step = a.step - 1 AND d.action IN ('approved', 'rejected', 'halted')
           AND (d.logged_at < a.logged_at OR d.logged_at = a.logged_at AND d.entry_id < a.entry_id)
      WHERE a.step >= 2 GROUP BY ALL)
SELECT run_id, phase, count(*) AS n_entries, count(*) FILTER (uncovered) AS n_uncovered,
       min(logged_at) FILTER (uncovered) AS first_uncovered_at,
       CASE WHEN n_uncovered = 0 THEN 'OK' ELSE 'VIOLATION' END AS status
FROM e GROUP BY run_id, phase
