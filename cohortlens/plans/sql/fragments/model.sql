model AS (SELECT DISTINCT ON (segment) * FROM prototypes
          WHERE saved_at = (SELECT max(saved_at) FROM prototypes) ORDER BY segment),
pilot AS (SELECT DISTINCT ON (segment) * FROM prototypes
          WHERE saved_at = (SELECT min(saved_at) FROM prototypes) ORDER BY segment)
