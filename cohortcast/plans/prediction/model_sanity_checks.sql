-- The heaviest term and the signs of the writing terms of each latest model.
WITH models AS (
    FROM stored_models
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment ORDER BY trained_at DESC, model_id DESC
    ) = 1
), terms AS (
    SELECT model_id, generate_subscripts(terms, 1)::INT AS term_no, unnest(terms, recursive := true) FROM models
), counted AS (
    SELECT *, contains(feature, 'ecrire') OR contains(feature, 'ecriture') AS is_writing
    FROM terms WHERE feature IS NOT NULL AND NOT isnan(weight)
)
SELECT sujet, id_client, annee_prediction, moment, model_id,
    count(feature)::INT AS n_terms,
    first(feature ORDER BY abs(weight) DESC, term_no) AS top_feature,
    first(weight ORDER BY abs(weight) DESC, term_no) AS top_weight,
    (count(*) FILTER (is_writing))::INT AS n_writing,
    (count(*) FILTER (is_writing AND weight >= 0))::INT AS n_writing_not_negative,
    bool_and(weight < 0) FILTER (is_writing) AS writing_all_negative
FROM models LEFT JOIN counted USING (model_id) GROUP BY ALL
