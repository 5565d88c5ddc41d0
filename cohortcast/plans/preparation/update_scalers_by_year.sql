-- The median and range of each grade-4 measure over a cohort's rows up to each of its school years.
WITH cells AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id_client, annee_prediction, moment, annee, COLUMNS('^(age_|nb_|resultat_.*(3e|etape))')::DOUBLE
        FROM pupils_g4
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id_client, annee_prediction, moment, annee))))
)
SELECT id_client, annee_prediction, moment, years.annee, feature, count(value) AS n_values, median(value) AS centre,
    if(max(value) = min(value), 1, max(value) - min(value)) AS spread
FROM (SELECT DISTINCT id_client, annee_prediction, moment, annee FROM pupils_g4) AS years
JOIN cells USING (id_client, annee_prediction, moment)
WHERE cells.annee <= years.annee
GROUP BY ALL
