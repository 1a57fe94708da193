-- White space removed around chunks: the characters Python's str.strip removes.
ws AS (SELECT chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
              || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
              || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
              || chr(8239) || chr(8287) || chr(12288) AS chars),
d AS (SELECT doc_id, body, length(body) AS n FROM policy_docs WHERE body IS NOT NULL AND length(body) > 0),
w(doc_id, idx, start, prev, wend) AS (
  SELECT d.doc_id, 0, 0, 0, e.wend FROM d, LATERAL (
    SELECT CASE WHEN 500 >= d.n THEN 500
                WHEN regexp_matches(substr(d.body, 1, 500), '\n\n') AND length(regexp_extract(substr(d.body, 1, 500), '(?s)^(.*)\n\n', 1)) + 2 > 0
                  THEN length(regexp_extract(substr(d.body, 1, 500), '(?s)^(.*)\n\n', 1)) + 2
                WHEN regexp_matches(substr(d.body, 1, 500), '\n') AND length(regexp_extract(substr(d.body, 1, 500), '(?s)^(.*)\n', 1)) + 1 > 0
                  THEN length(regexp_extract(substr(d.body, 1, 500), '(?s)^(.*)\n', 1)) + 1
                WHEN regexp_matches(substr(d.body, 1, 500), '\. ') AND length(regexp_extract(substr(d.body, 1, 500), '(?s)^(.*)\. ', 1)) + 2 > 0
                  THEN length(regexp_extract(substr(d.body, 1, 500), '(?s)^(.*)\. ', 1)) + 2
                WHEN regexp_matches(substr(d.body, 1, 500), ' ') AND length(regexp_extract(substr(d.body, 1, 500), '(?s)^(.*) ', 1)) + 1 > 0
                  THEN length(regexp_extract(substr(d.body, 1, 500), '(?s)^(.*) ', 1)) + 1
                ELSE 500 END AS wend) e
  UNION ALL
  SELECT w.doc_id, w.idx + 1, s.ns, w.wend, e.wend FROM w JOIN d ON d.doc_id = w.doc_id,
  LATERAL (SELECT greatest(w.start + 1, w.wend - 100) AS ns) s,
  LATERAL (SELECT substr(d.body, s.ns + 1, 500) AS win) x,
  LATERAL (
    SELECT CASE WHEN s.ns + 500 >= d.n THEN s.ns + 500
                WHEN regexp_matches(x.win, '\n\n') AND s.ns + length(regexp_extract(x.win, '(?s)^(.*)\n\n', 1)) + 2 > w.wend
                  THEN s.ns + length(regexp_extract(x.win, '(?s)^(.*)\n\n', 1)) + 2
                WHEN regexp_matches(x.win, '\n') AND s.ns + length(regexp_extract(x.win, '(?s)^(.*)\n', 1)) + 1 > w.wend
                  THEN s.ns + length(regexp_extract(x.win, '(?s)^(.*)\n', 1)) + 1
                WHEN regexp_matches(x.win, '\. ') AND s.ns + length(regexp_extract(x.win, '(?s)^(.*)\. ', 1)) + 2 > w.wend
                  THEN s.ns + length(regexp_extract(x.win, '(?s)^(.*)\. ', 1)) + 2
                WHEN regexp_matches(x.win, ' ') AND s.ns + length(regexp_extract(x.win, '(?s)^(.*) ', 1)) + 1 > w.wend
                  THEN s.ns + length(regexp_extract(x.win, '(?s)^(.*) ', 1)) + 1
                ELSE s.ns + 500 END AS wend) e
  WHERE w.wend < d.n
),
raw AS (SELECT w.doc_id, w.idx, w.start, substr(d.body, w.start + 1, least(w.wend, d.n) - w.start) AS r FROM w JOIN d USING (doc_id)),
ch AS (SELECT raw.doc_id, raw.idx, trim(r, ws.chars) AS text, raw.start + length(r) - length(ltrim(r, ws.chars)) AS first_pos
       FROM raw, ws WHERE trim(r, ws.chars) <> ''),
lines AS (SELECT doc_id, line, sum(length(line) + 1) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pos, i
          FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS i FROM d)),
heads AS (SELECT doc_id, coalesce(pos, 0) AS pos, ltrim(line, '# ') AS section FROM lines WHERE starts_with(line, '#')),
numbered AS (SELECT ch.*, row_number() OVER (PARTITION BY doc_id ORDER BY idx) - 1 AS chunk_index,
                    count(*) OVER (PARTITION BY doc_id) AS total_chunks FROM ch)
