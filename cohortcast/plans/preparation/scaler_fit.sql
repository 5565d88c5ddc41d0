-- Median and range of each grade-4 measure in each cohort's history.
WITH cells AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id_client, annee_prediction, moment,
            COLUMNS('^(age_|nb_|resultat_.*(3e|etape))')::DOUBLE
        FROM pupils_g4 WHERE annee < annee_prediction
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id_client, annee_prediction, moment))))
)
SELECT id_client, annee_prediction, moment, feature, count(value) AS n_values, median(value) AS centre,
    if(max(value) = min(value), 1, max(value) - min(value)) AS spread
FROM cells GROUP BY ALL
