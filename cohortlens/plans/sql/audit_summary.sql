WITH l AS (SELECT DISTINCT ON (entry_id) entry_id, logged_at, run_id, lower(phase) AS phase, agent FROM audit_log ORDER BY entry_id)
SELECT phase, count(*) AS n_entries, list_sort(list(DISTINCT agent)) AS agents, count(DISTINCT run_id) AS n_runs,
       min(logged_at) AS first_at, max(logged_at) AS last_at, list_sort(list(DISTINCT phase)) AS phases
FROM l GROUP BY ROLLUP (phase)
