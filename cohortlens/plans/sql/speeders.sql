WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id), med AS (SELECT wave, median(duration_s::DOUBLE) AS wave_median FROM r GROUP BY wave)
SELECT response_id, wave, duration_s, wave_median, coalesce(duration_s < wave_median / 3, false) AS flagged FROM r JOIN med USING (wave)
