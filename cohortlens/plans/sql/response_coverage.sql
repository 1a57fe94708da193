WITH active AS (SELECT * FROM roster WHERE active),
waves AS (SELECT DISTINCT wave FROM responses),
resp AS (SELECT DISTINCT person_id, wave FROM responses WHERE person_id IS NOT NULL),
people AS (UNPIVOT (SELECT person_id, business_unit, job_level, flsa, tenure FROM active)
           ON business_unit, job_level, flsa, tenure INTO NAME column_name VALUE level),
g AS (SELECT w.wave, column_name, level, count(*) AS population, count(resp.person_id) AS responded
      FROM people CROSS JOIN waves w LEFT JOIN resp ON resp.person_id = people.person_id AND resp.wave = w.wave GROUP BY ALL)
SELECT *, responded / population AS rate, responded / population < 0.70 AS low FROM g
