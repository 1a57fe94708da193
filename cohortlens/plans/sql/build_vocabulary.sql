WITH RECURSIVE
-- include vocabulary
SELECT term, count::BIGINT AS count, df::BIGINT AS df, idf FROM v
