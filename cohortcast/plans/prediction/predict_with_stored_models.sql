-- Each distinct target row, scored term by term with its cohort's latest model.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION ALL BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6
), models AS (
    FROM stored_models
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment ORDER BY trained_at DESC, model_id DESC
    ) = 1
), terms AS (
    SELECT model_id, generate_subscripts(terms, 1)::INT AS term_no, unnest(terms, recursive := true) FROM models
), targets AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (SELECT DISTINCT * FROM pupils) WHERE annee = annee_prediction
), cells AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (
            id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe, sujet,
            scolarite_pere, scolarite_mere, lieu_naissance, categorie_linguistique, statut_generation,
            ind_echec_ecriture_examen, note_passage_examen_ecriture, resultat_examen, res_examen
        ))::DOUBLE
        FROM targets
    ) ON COLUMNS(* EXCLUDE (row_no)) INTO NAME feature VALUE value
), log_odds AS (
    SELECT row_no, model_id, coalesce(if(isnan(decision_threshold), NULL, decision_threshold), 0.5) AS cut_off,
        any_value(intercept) + coalesce(
            sum(weight * (value - centre) / if(spread = 0, 1, spread))
                FILTER (NOT isnan(weight + value + centre + spread)),
            0
        ) AS z
    FROM targets JOIN models USING (sujet, id_client, annee_prediction, moment)
    LEFT JOIN terms USING (model_id)
    LEFT JOIN cells USING (row_no, feature)
    GROUP BY ALL
), scored AS (
    SELECT *, 1 / (1 + exp(-z)) AS prediction_probabilite FROM targets JOIN log_odds USING (row_no)
)
SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe, model_id,
    prediction_probabilite, (prediction_probabilite > cut_off)::DOUBLE AS prediction
FROM scored
