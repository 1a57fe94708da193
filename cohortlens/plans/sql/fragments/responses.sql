r AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id)
