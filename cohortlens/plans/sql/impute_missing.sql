WITH
-- include responses
, m AS (SELECT wave, median(cared_about::DOUBLE) d1, median(excited::DOUBLE) d2, median(helpful_info::DOUBLE) d3,
               median(trust_leadership::DOUBLE) d4, median(morale::DOUBLE) d5 FROM r GROUP BY wave)
SELECT response_id, r.wave, coalesce(cared_about::DOUBLE, d1) AS cared_about, coalesce(excited::DOUBLE, d2) AS excited,
       coalesce(helpful_info::DOUBLE, d3) AS helpful_info, coalesce(trust_leadership::DOUBLE, d4) AS trust_leadership,
       coalesce(morale::DOUBLE, d5) AS morale, coalesce(business_unit, 'Unknown') AS business_unit,
       coalesce(job_level, 'Unknown') AS job_level, coalesce(flsa, 'Unknown') AS flsa, coalesce(tenure, 'Unknown') AS tenure,
       ((cared_about IS NULL AND d1 IS NOT NULL)::INT + (excited IS NULL AND d2 IS NOT NULL)::INT
        + (helpful_info IS NULL AND d3 IS NOT NULL)::INT + (trust_leadership IS NULL AND d4 IS NOT NULL)::INT
        + (morale IS NULL AND d5 IS NOT NULL)::INT + (business_unit IS NULL)::INT + (job_level IS NULL)::INT
        + (flsa IS NULL)::INT + (tenure IS NULL)::INT) AS n_imputed
FROM r JOIN m USING (wave)
