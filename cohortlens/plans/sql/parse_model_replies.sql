-- DuckDB's JSON check also accepts a few non-standard forms (NaN, trailing commas) that the job rejects;
-- the two agree on replies without them.
WITH ws AS (SELECT chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
              || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
              || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
              || chr(8239) || chr(8287) || chr(12288) AS chars),
t AS (SELECT reply_id, kind, trim(raw_text, ws.chars) AS t FROM model_replies, ws),
c AS (SELECT reply_id, kind, t, regexp_extract(t, '(?s)\[.*\]') AS span FROM t),
p AS (SELECT reply_id, kind, CASE WHEN json_valid(t) THEN t WHEN span <> '' AND json_valid(span) THEN span END AS parsed FROM c)
SELECT reply_id, kind, parsed,
       CASE json_type(parsed::JSON) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' WHEN 'HUGEINT' THEN 'number' END AS value_type,
       parsed IS NULL AS parse_error
FROM p
