WITH
-- include responses
SELECT person_id, wave, arg_max(response_id, (submitted_at, response_id)) AS response_id,
       max(submitted_at) AS submitted_at, count(DISTINCT response_id) AS n_responses
FROM r WHERE person_id IS NOT NULL GROUP BY person_id, wave
