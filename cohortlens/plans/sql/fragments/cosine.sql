usable AS (SELECT vec_id, doc_id, source_type, list_transform(vector, lambda x: x::DOUBLE) AS v FROM passage_vectors
           WHERE vector IS NOT NULL AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x)))
             AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
q AS (SELECT query_id, topic, list_transform(vector, lambda x: x::DOUBLE) AS qv FROM topic_queries),
sc AS (SELECT q.query_id, u.vec_id, u.doc_id, u.source_type,
              list_sum(list_transform(range(1, len(qv) + 1), lambda i: qv[i] * v[i]))
              / (sqrt(list_sum(list_transform(qv, lambda x: x * x))) * sqrt(list_sum(list_transform(v, lambda x: x * x)))) AS score
       FROM q, usable u)
