-- The official scores after the staged ones have replaced or joined them.
WITH latest AS (
    SELECT * REPLACE (if(isnan(prediction_probabilite), NULL, prediction_probabilite) AS prediction_probabilite)
    FROM risk_scores WHERE type_dataset IN ('Test', 'Prediction', 'StagingTest', 'StagingPrediction')
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        type_dataset
        ORDER BY scored_at DESC, score_id DESC
    ) = 1
), candidates AS (
    SELECT * REPLACE (replace(type_dataset, 'Staging', '') AS type_dataset), type_dataset LIKE 'Staging%' AS is_staged
    FROM latest
)
SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe, type_dataset,
    last(score_id ORDER BY is_staged) AS score_id,
    last(prediction_probabilite ORDER BY is_staged) AS prediction_probabilite,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_staged) THEN 'inserted' ELSE 'kept' END AS merge_action
FROM candidates GROUP BY ALL
