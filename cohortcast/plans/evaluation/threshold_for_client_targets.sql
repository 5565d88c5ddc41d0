-- The highest threshold that meets the client's target for missed failures.
WITH steps AS (
    SELECT *, unnest(range(51))::INT AS step_no FROM risk_scores
    WHERE ind_echec_ecriture_examen IN (0, 1) AND type_dataset = 'Test'
), decisions AS (
    SELECT *, step_no * 0.02::DOUBLE AS threshold,
        (isfinite(prediction_probabilite) AND prediction_probabilite > threshold) IS TRUE AS flagged
    FROM steps
), sweep AS (
    SELECT sujet, id_client, annee_prediction, moment, step_no, threshold,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND NOT flagged) AS tn,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND flagged) AS fp,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND NOT flagged) AS fn,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND flagged) AS tp
    FROM decisions GROUP BY ALL
), targets AS (
    SELECT id_client, annee AS annee_prediction, min(score_fnr) AS fnr, min(score_tpe) AS tpe
    FROM client_config GROUP BY ALL
), judged AS (
    SELECT *, tn + fp + fn + tp AS n_rows, fn + tp AS n_failed,
        coalesce(fnr, 25) AS score_fnr, coalesce(tpe, 35) AS score_tpe,
        100 * fn <= score_fnr::HUGEINT * n_failed AS meets
    FROM sweep LEFT JOIN targets USING (id_client, annee_prediction) WHERE fn + tp > 0
)
SELECT DISTINCT ON (sujet, id_client, annee_prediction, moment)
    sujet, id_client, annee_prediction, moment, n_rows, n_failed, score_fnr, score_tpe,
    if(meets, step_no, NULL) AS step_no,
    if(meets, threshold, NULL) AS threshold,
    if(meets, fn, NULL) AS n_missed,
    if(meets, fp + tp, NULL) AS n_flagged,
    meets AND 100 * (fp + tp) <= score_tpe::HUGEINT * n_rows AS meets_both
FROM judged ORDER BY meets DESC, judged.step_no DESC
