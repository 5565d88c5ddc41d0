-- Trial predictions against official ones, paired by row key.
WITH latest AS (
    SELECT * REPLACE (if(isnan(prediction_probabilite), NULL, prediction_probabilite) AS prediction_probabilite)
    FROM risk_scores WHERE type_dataset IN ('Prediction', 'StagingPrediction')
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        type_dataset
        ORDER BY scored_at DESC, score_id DESC
    ) = 1
), sides AS (
    SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        if(count(*) = 2, 'both', any_value(type_dataset)) AS side,
        max(prediction_probabilite) FILTER (type_dataset = 'Prediction') AS official,
        max(prediction_probabilite) FILTER (type_dataset = 'StagingPrediction') AS staged
    FROM latest GROUP BY ALL
)
SELECT sujet, id_client, annee_prediction, moment,
    count(*) FILTER (side = 'both') AS n_pairs,
    count(*) FILTER (side = 'StagingPrediction') AS n_only_staging,
    count(*) FILTER (side = 'Prediction') AS n_only_official,
    count(*) FILTER (side = 'both' AND staged > 0.5 AND coalesce(official, 0) <= 0.5) AS n_newly_flagged,
    count(*) FILTER (side = 'both' AND official > 0.5 AND coalesce(staged, 0) <= 0.5) AS n_newly_cleared,
    avg(abs(staged - official)) AS mean_abs_change,
    max(abs(staged - official)) AS max_abs_change
FROM sides GROUP BY ALL HAVING n_pairs > 0 OR count(DISTINCT side) = 2
