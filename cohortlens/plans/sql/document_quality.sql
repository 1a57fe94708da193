WITH d AS (
  SELECT doc_id, body, regexp_extract_all(body, '((?:January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})', 1) AS found
  FROM policy_docs),
p AS (SELECT doc_id, body, list_filter(list_transform(found, lambda s: CASE
            WHEN regexp_matches(s, '^[0-9]{4}-') THEN try_strptime(s, '%Y-%m-%d')::DATE
            WHEN regexp_matches(s, '^[0-9]{2}/') THEN try_strptime(s, '%d/%m/%Y')::DATE
            ELSE try_strptime(s, '%B %d, %Y')::DATE END), lambda x: x IS NOT NULL)[1] AS doc_date FROM d)
SELECT doc_id, length(body)::INT AS n_chars, length(body) < 100 AS too_short, length(body) > 500000 AS too_long, doc_date,
       coalesce(doc_date < DATE '2025-12-31', false) AS stale
FROM p
