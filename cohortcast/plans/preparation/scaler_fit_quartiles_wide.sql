-- Quartiles of each grade-6 measure in each cohort's history.
WITH cells AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id_client, annee_prediction, moment,
            COLUMNS('^(age_|nb_|imse_|res_.*(final|etape|4e))')::DOUBLE
        FROM pupils_g6 WHERE annee < annee_prediction
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id_client, annee_prediction, moment))))
)
SELECT id_client, annee_prediction, moment, feature, count(value) AS n_values,
    quantile_cont(value, 0.25) AS q25, median(value) AS centre, quantile_cont(value, 0.75) AS q75,
    if(q75 = q25, 1, q75 - q25) AS spread
FROM cells GROUP BY id_client, annee_prediction, moment, feature
