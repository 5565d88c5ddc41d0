-- Each cohort's validation figures against the acceptance limits.
WITH counts AS (
    SELECT sujet, id_client, annee_prediction, moment,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND NOT flagged) AS tn,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND flagged) AS fp,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND NOT flagged) AS fn,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND flagged) AS tp
    FROM (
        SELECT *, (isfinite(prediction_probabilite) AND prediction_probabilite > 0.5) IS TRUE AS flagged
        FROM risk_scores
    )
    WHERE type_dataset = 'Test' GROUP BY ALL
)
SELECT sujet, id_client, annee_prediction, moment,
    tn + fp + fn + tp AS n_labelled,
    fn / nullif(fn + tp, 0) AS score1,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    if(moment = '0', 0.40, 0.35)::DOUBLE AS score1_limit,
    coalesce(score1 <= score1_limit + 1e-12, false) AS score1_ok,
    mcc >= 0.15 - 1e-12 AS mcc_ok,
    score1_ok AND mcc_ok AS accepted
FROM counts
