-- The logged figures of completed trainings against the acceptance limits.
WITH logged AS (
    SELECT run_id, metric_name, if(isnan(num_value), NULL, num_value) AS number, text_value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_id DESC) = 1
)
SELECT plan_order, sujet, no_organisme, prediction_pour_annee, prediction_numero, tp_id_serie,
    missed.number AS score1,
    correlation.number AS mcc,
    if(prediction_numero = '0', 0.40, 0.35)::DOUBLE AS score1_limit,
    CASE
        WHEN score1 IS NULL OR mcc IS NULL THEN 'incomplete'
        WHEN score1 <= score1_limit AND mcc >= 0.15 THEN 'accepted'
        ELSE 'rejected'
    END AS verdict
FROM run_ledger
LEFT JOIN logged missed ON missed.run_id = tp_id_serie AND missed.metric_name = 'score1'
LEFT JOIN logged correlation ON correlation.run_id = tp_id_serie AND correlation.metric_name = 'matthewCC'
WHERE tp_est_fait = '1' AND tp_code_sortie = 'Complete'
