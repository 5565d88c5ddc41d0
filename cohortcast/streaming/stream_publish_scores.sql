-- The results table once all scores have arrived.
SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe, type_dataset,
    score_id, scored_at,
    if(isnan(s.prediction_probabilite), NULL, s.prediction_probabilite) AS prediction_probabilite,
    if(isfinite(s.prediction_probabilite) AND s.prediction_probabilite > 0.5, 1, 0)::DOUBLE AS prediction,
    count(*) OVER pupil AS n_scores
FROM risk_scores s
WINDOW pupil AS (
    PARTITION BY sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
    type_dataset
)
QUALIFY row_number() OVER (pupil ORDER BY scored_at DESC, score_id DESC) = 1
