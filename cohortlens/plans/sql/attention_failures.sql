WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id), att AS (
  SELECT response_id, wave,
         (CASE WHEN attention_check_1 = 4 THEN 0 ELSE 1 END) + (CASE WHEN attention_check_2 = 2 THEN 0 ELSE 1 END) AS failures
  FROM r
)
SELECT response_id, wave, failures::INT AS failures, failures >= 1 AS flagged FROM att
