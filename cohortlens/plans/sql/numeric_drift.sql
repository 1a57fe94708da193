WITH
-- include ks
SELECT item, n1::BIGINT AS n1, n2::BIGINT AS n2, d, p, coalesce(p < 0.01, false) AS drift FROM p
