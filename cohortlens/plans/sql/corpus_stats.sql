WITH RECURSIVE
-- include chunks
, idx AS (
  SELECT n.doc_id, n.text,
         coalesce((SELECT arg_max(h.section, h.pos) FROM heads h WHERE h.doc_id = n.doc_id AND h.pos <= n.first_pos), 'General') AS section
  FROM numbered n),
src AS (SELECT doc_id, CASE WHEN contains(path, '/codebook/') THEN 'codebook' ELSE 'org' END AS source FROM policy_docs)
SELECT count(DISTINCT idx.doc_id) AS documents, count(*) AS chunks, avg(length(text)) AS mean_chars,
       list_sort(list(DISTINCT source)) AS sources, count(*) FILTER (WHERE length(text) < 50) AS short_chunks,
       count(*) FILTER (WHERE section = 'General') AS general_chunks
FROM idx LEFT JOIN src USING (doc_id)
