-- Pupils at risk by class, school and client.
WITH latest AS (
    SELECT * REPLACE (if(isnan(prediction_probabilite), NULL, prediction_probabilite) AS prediction_probabilite)
    FROM risk_scores WHERE type_dataset = 'Prediction'
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        type_dataset
        ORDER BY scored_at DESC, score_id DESC
    ) = 1
), levels AS (
    SELECT *, 'class' AS level_name FROM latest
    UNION ALL SELECT * REPLACE (NULL AS groupe_repere), 'school' FROM latest
    UNION ALL SELECT * REPLACE (NULL AS organisme, NULL AS ecole, NULL AS groupe_repere), 'client' FROM latest
)
SELECT sujet, id_client, annee_prediction, moment, level_name, organisme, ecole, groupe_repere,
    count(*) AS n_rows,
    count(*) FILTER (prediction_probabilite > 0.5) AS n_at_risk,
    count(*) FILTER (prediction_probabilite > 0.5) * 100 / count(*) AS pct_at_risk,
    avg(prediction_probabilite) AS mean_probability
FROM levels GROUP BY ALL
