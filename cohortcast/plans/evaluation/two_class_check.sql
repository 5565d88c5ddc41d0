-- Whether the labels and predictions of each score set show both classes.
WITH decided AS (
    SELECT *, if(isnan(ind_echec_ecriture_examen), NULL, ind_echec_ecriture_examen) AS label,
        CASE WHEN label IS NOT NULL THEN (isfinite(prediction_probabilite) AND prediction_probabilite > 0.5)
            IS TRUE::INT END AS predicted
    FROM risk_scores
)
SELECT sujet, id_client, annee_prediction, moment, type_dataset,
    count(*) AS n_rows,
    count(label) AS n_labelled,
    count(*) FILTER (label = 1) AS n_failed,
    count(*) FILTER (predicted = 1) AS n_predicted,
    coalesce(min(least(label, predicted)) < max(greatest(label, predicted)), false) AS two_classes,
    count(*) FILTER (label = 1) > 0 AS has_failure
FROM decided GROUP BY ALL
