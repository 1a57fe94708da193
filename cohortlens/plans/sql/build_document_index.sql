WITH RECURSIVE
-- include chunks
SELECT n.doc_id, n.chunk_index::INT AS chunk_index, n.doc_id::VARCHAR || '_chunk_' || n.chunk_index::VARCHAR AS chunk_id,
       n.total_chunks::INT AS total_chunks,
       coalesce((SELECT arg_max(h.section, h.pos) FROM heads h WHERE h.doc_id = n.doc_id AND h.pos <= n.first_pos), 'General') AS section,
       n.text
FROM numbered n
