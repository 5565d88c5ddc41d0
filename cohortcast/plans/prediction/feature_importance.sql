-- The terms of each latest model, ranked by the size of their weights.
WITH models AS (
    FROM stored_models
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment ORDER BY trained_at DESC, model_id DESC
    ) = 1
), terms AS (
    SELECT model_id, generate_subscripts(terms, 1)::INT AS term_no, unnest(terms, recursive := true) FROM models
)
SELECT sujet, id_client, annee_prediction, moment,
    (row_number() OVER (PARTITION BY model_id ORDER BY abs(weight) DESC, term_no))::INT AS importance_rank,
    model_id, feature, weight,
    abs(weight) / nullif(sum(abs(weight)) OVER (PARTITION BY model_id), 0) AS importance,
    if(isnan(spread), NULL, weight / if(spread = 0, 1, spread)) AS weight_per_unit
FROM models JOIN terms USING (model_id)
WHERE feature IS NOT NULL AND NOT isnan(weight)
