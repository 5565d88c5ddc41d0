-- Each measure of each distinct grade-4 target row, scaled as the terms of its model say.
WITH models AS (
    FROM stored_models WHERE sujet = 'ERE4P'
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment ORDER BY trained_at DESC, model_id DESC
    ) = 1
), terms AS (
    SELECT model_id, generate_subscripts(terms, 1)::INT AS term_no, unnest(terms, recursive := true) FROM models
), cells AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
            COLUMNS('^(age_|nb_|resultat_.*(3e|etape))')::DOUBLE
        FROM pupils_g4 WHERE annee = annee_prediction
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (
        COLUMNS(* EXCLUDE (id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe))
    ))
)
SELECT DISTINCT id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe, term_no,
    feature,
    if(isnan(value + centre + spread), NULL, (value - centre) / if(spread = 0, 1, spread)) AS scaled,
    scaled * if(spread = 0, 1, spread) + centre AS restored
FROM cells JOIN models USING (id_client, annee_prediction, moment) JOIN terms USING (model_id, feature)
