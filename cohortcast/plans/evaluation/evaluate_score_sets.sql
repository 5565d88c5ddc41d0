-- Confusion counts and quality figures of every score set with a label.
WITH counts AS (
    SELECT sujet, id_client, annee_prediction, moment, type_dataset,
        count(*) FILTER (isnan(ind_echec_ecriture_examen) IS NOT FALSE) AS n_unlabelled,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND NOT flagged) AS tn,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND flagged) AS fp,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND NOT flagged) AS fn,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND flagged) AS tp
    FROM (
        SELECT *, (isfinite(prediction_probabilite) AND prediction_probabilite > 0.5) IS TRUE AS flagged
        FROM risk_scores
    )
    GROUP BY ALL
)
SELECT *,
    fn / nullif(fn + tp, 0) AS score1,
    (fp + tp) / (tn + fp + fn + tp) AS score2,
    fp / nullif(tn + fp, 0) AS fpr,
    (3 * score1) ** 2 + score2 ** 2 AS score_pondere,
    ((fn + tp) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / (tn + fp + fn + tp) AS f1_weighted,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    list_avg([tp / nullif(fn + tp, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    (fp + tp) / nullif(fn + tp, 0) AS ratio_pred_real
FROM counts WHERE tn + fp + fn + tp > 0
