-- Areas under the precision-recall curve, with a point per distinct probability.
WITH points AS (
    SELECT sujet, id_client, annee_prediction, moment, type_dataset, prediction_probabilite AS p,
        count(*) AS n, count(*) FILTER (ind_echec_ecriture_examen = 1) AS failed
    FROM risk_scores WHERE ind_echec_ecriture_examen IN (0, 1) AND NOT isnan(prediction_probabilite)
    GROUP BY ALL
), curve AS (
    SELECT *, sum(failed) OVER (score_set ORDER BY p DESC) / sum(n) OVER (score_set ORDER BY p DESC) AS precise,
        sum(failed) OVER (score_set ORDER BY p DESC) / nullif(sum(failed) OVER score_set, 0) AS recall
    FROM points WINDOW score_set AS (PARTITION BY sujet, id_client, annee_prediction, moment, type_dataset)
), segments AS (
    SELECT *, recall - lag(recall, 1, 0) OVER falling AS gain, lag(precise, 1, 1) OVER falling AS previous
    FROM curve WINDOW falling AS (PARTITION BY sujet, id_client, annee_prediction, moment, type_dataset ORDER BY p DESC)
)
SELECT sujet, id_client, annee_prediction, moment, type_dataset, sum(n)::BIGINT AS n_rows, sum(failed)::BIGINT
    AS n_failed,
    sum(gain * precise) AS average_precision,
    sum(gain * (precise + previous) / 2) AS auc_precision_recall
FROM segments GROUP BY ALL HAVING n_failed > 0
