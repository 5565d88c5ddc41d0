-- The latest value of each known figure, by run.
WITH logged AS (
    SELECT run_id, metric_name, if(isnan(num_value), NULL, num_value) AS number, text_value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_id DESC) = 1
)
SELECT run_id, count(*) AS n_names,
    max(number) FILTER (metric_name = 'score1') AS score1,
    max(number) FILTER (metric_name = 'score2') AS score2,
    max(number) FILTER (metric_name = 'score_pondere') AS score_pondere,
    max(number) FILTER (metric_name = 'score1_predict') AS score1_predict,
    max(number) FILTER (metric_name = 'matthewCC') AS mcc,
    max(number) FILTER (metric_name = 'matthewCC_predict') AS mcc_predict,
    max(number) FILTER (metric_name = 'ACCURACY') AS accuracy,
    max(number) FILTER (metric_name = 'bACCURACY') AS balanced_accuracy,
    max(number) FILTER (metric_name = 'C') AS c,
    max(number) FILTER (metric_name = 'best classification threshold') AS best_threshold,
    max(text_value) FILTER (metric_name = 'penalty') AS penalty,
    max(text_value) FILTER (metric_name = 'message_err') AS message_err
FROM logged GROUP BY run_id
