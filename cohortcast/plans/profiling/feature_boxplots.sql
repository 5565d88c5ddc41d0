-- Quartiles, whiskers and outliers of each grade-4 measure by cohort and school year.
WITH cells AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id_client, annee_prediction, moment, annee,
            COLUMNS('^(age_|nb_|resultat_.*(3e|etape))')::DOUBLE
        FROM pupils_g4
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id_client, annee_prediction, moment, annee))))
), boxes AS (
    SELECT id_client, annee_prediction, moment, annee, feature, count(*) AS n_values,
        quantile_cont(value, 0.25) AS q25, median(value) AS q50, quantile_cont(value, 0.75) AS q75
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
), fenced AS (
    SELECT *, value BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM boxes JOIN cells USING (id_client, annee_prediction, moment, annee, feature)
)
SELECT id_client, annee_prediction, moment, annee, feature, n_values, q25, q50, q75,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
