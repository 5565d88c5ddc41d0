-- Validation errors over all cohorts at each threshold, and the cohorts that would be accepted.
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
), judged AS (
    SELECT *, fn / nullif(fn + tp, 0) AS score1,
        coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
    FROM sweep
), pooled AS (
    SELECT sujet, moment, step_no, threshold,
        sum(tn)::BIGINT AS tn, sum(fp)::BIGINT AS fp, sum(fn)::BIGINT AS fn, sum(tp)::BIGINT AS tp,
        count(*) AS n_cohorts,
        count(*) FILTER (score1 <= if(moment = '0', 0.40, 0.35) + 1e-12 AND mcc >= 0.15 - 1e-12) AS n_accepted
    FROM judged GROUP BY ALL
)
SELECT sujet, moment, step_no, threshold, tn, fp, fn, tp,
    fn / nullif(fn + tp, 0) AS score1,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    n_cohorts, n_accepted
FROM pooled
