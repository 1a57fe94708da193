WITH
-- include association
SELECT column_name, n::BIGINT AS n, chi2, dof, p, sqrt(chi2 / (n * (least(r, c) - 1))) AS v,
       CASE WHEN sqrt(chi2 / (n * (least(r, c) - 1))) > 0.5 THEN 'strong' WHEN sqrt(chi2 / (n * (least(r, c) - 1))) > 0.3 THEN 'moderate'
            ELSE 'weak' END AS strength, coalesce(p < 0.05, false) AS significant
FROM pv
