-- The figures of both years at the threshold that is best on the validation year.
WITH steps AS (
    SELECT *, unnest(range(51))::INT AS step_no FROM risk_scores
    WHERE ind_echec_ecriture_examen IN (0, 1)
), decisions AS (
    SELECT *, step_no * 0.02::DOUBLE AS threshold,
        (isfinite(prediction_probabilite) AND prediction_probabilite > threshold) IS TRUE AS flagged
    FROM steps
), sweep AS (
    SELECT sujet, id_client, annee_prediction, moment, type_dataset, step_no, threshold,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND NOT flagged) AS tn,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND flagged) AS fp,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND NOT flagged) AS fn,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND flagged) AS tp
    FROM decisions GROUP BY ALL
), scored AS (
    SELECT *, fn / (fn + tp) AS score1, (fp + tp) / (tn + fp + fn + tp) AS score2,
        (3 * score1) ** 2 + score2 ** 2 AS score_pondere,
        coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
    FROM sweep WHERE fn + tp > 0
), chosen AS (
    SELECT DISTINCT ON (sujet, id_client, annee_prediction, moment) * FROM scored WHERE type_dataset = 'Test'
    QUALIFY score_pondere <= min(score_pondere) OVER (PARTITION BY sujet, id_client, annee_prediction, moment) + 1e-12
    ORDER BY step_no
)
SELECT sujet, id_client, annee_prediction, moment, step_no, v.score1, v.score2, v.score_pondere, v.mcc,
    t.score1 AS score1_predict, t.score2 AS score2_predict, t.score_pondere AS score_pondere_predict,
    t.mcc AS mcc_predict
FROM chosen v JOIN scored t USING (sujet, id_client, annee_prediction, moment, step_no)
WHERE t.type_dataset = 'Prediction'
