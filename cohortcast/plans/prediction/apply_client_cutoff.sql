-- Every score decided by its client's cut-off.
WITH cut_offs AS (
    SELECT id_client, annee AS annee_prediction, min(cut_off_prediction) AS agreed FROM client_config GROUP BY ALL
)
SELECT score_id, sujet, id_client, annee_prediction, moment,
    if(isnan(s.prediction_probabilite), NULL, s.prediction_probabilite) AS prediction_probabilite,
    coalesce(agreed, 50) AS cut_off,
    if(isfinite(s.prediction_probabilite) AND s.prediction_probabilite > cut_off / 100, 1, 0)::DOUBLE AS prediction
FROM risk_scores s LEFT JOIN cut_offs USING (id_client, annee_prediction)
