-- How many thresholds put each figure in its green band.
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
), bands AS (
    SELECT *, (tp / (fn + tp) + tn / (tn + fp)) / 2 AS balanced,
        coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0)
            AS mcc,
        (fp + tp) / (fn + tp) BETWEEN 1 - 1e-12 AND 1.5 + 1e-12 AS in_ratio,
        fn / (fn + tp) BETWEEN 0.05 - 1e-12 AND 0.3 + 1e-12 AS in_score1,
        (fp + tp) / (tn + fp + fn + tp) BETWEEN 0.05 - 1e-12 AND 0.3 + 1e-12 AS in_score2,
        fp / (tn + fp) BETWEEN 0.05 - 1e-12 AND 0.3 + 1e-12 AS in_fpr,
        balanced >= 0.7 - 1e-12 AS in_balanced,
        mcc >= 0.3 - 1e-12 AS in_mcc,
        in_ratio AND in_score1 AND in_score2 AND in_fpr AND in_balanced AND in_mcc AS green
    FROM sweep WHERE fn + tp > 0 AND tn + fp > 0
)
SELECT sujet, id_client, annee_prediction, moment, type_dataset,
    count_if(in_ratio)::INT AS n_ratio,
    count_if(in_score1)::INT AS n_score1,
    count_if(in_score2)::INT AS n_score2,
    count_if(in_fpr)::INT AS n_fpr,
    count_if(in_balanced)::INT AS n_balanced,
    count_if(in_mcc)::INT AS n_mcc,
    count_if(green)::INT AS n_green,
    min(step_no) FILTER (green) AS first_green_step,
    max(step_no) FILTER (green) AS last_green_step,
    min(balanced) AS min_balanced,
    max(balanced) AS max_balanced,
    max(mcc) AS max_mcc
FROM bands GROUP BY ALL
