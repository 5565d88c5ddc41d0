-- Each grade-4 measure of the target year against the cohort's history.
WITH cells AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id_client, annee_prediction, moment, annee,
            COLUMNS('^(age_|nb_|resultat_.*(3e|etape))')::DOUBLE
        FROM pupils_g4
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id_client, annee_prediction, moment, annee))))
), history AS (
    SELECT id_client, annee_prediction, moment, feature,
        count(*) AS n_history, median(value) AS centre, min(value) AS low, max(value) AS high
    FROM cells WHERE annee < annee_prediction AND value IS NOT NULL GROUP BY ALL
)
SELECT id_client, annee_prediction, moment, feature, n_history, count(*) AS n_target,
    (median(value) - any_value(centre)) / any_value(if(high = low, 1, high - low)) AS median_shift,
    count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high) AS n_above
FROM cells JOIN history USING (id_client, annee_prediction, moment, feature)
WHERE annee = annee_prediction AND value IS NOT NULL GROUP BY ALL
