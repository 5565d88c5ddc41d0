-- What an empty grade-4 results table holds after publishing.
WITH latest AS (
    SELECT * REPLACE (if(isnan(prediction_probabilite), NULL, prediction_probabilite) AS prediction_probabilite)
    FROM risk_scores WHERE sujet = 'ERE4P'
    QUALIFY row_number() OVER (
        PARTITION BY id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        type_dataset
        ORDER BY scored_at DESC, score_id DESC
    ) = 1
), pupils AS (
    SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)), NULL, COLUMNS(*))
    FROM pupils_g4
)
SELECT p.* RENAME (
        organisme AS org, ecole AS cod_ecole, sexe AS cod_sexe_eleve, groupe_repere AS cod_groupe_repere,
        ind_ehdaa AS ind_avec_ehdaa, ind_plan_intervention AS ind_plan_intervention_ehdaa,
        ind_echec_ecriture_examen AS ind_echec_ecriture_ex_4e_annee,
        note_passage_examen_ecriture AS note_passage_examen_ecriture_4e
    ),
    type_dataset,
    coalesce(prediction_probabilite > 0.5, false)::DOUBLE AS prediction,
    prediction_probabilite
FROM latest s JOIN pupils p
    ON (s.id_client, s.annee_prediction, s.moment, s.organisme, s.fiche, s.annee)
        = (p.id_client, p.annee_prediction, p.moment, p.organisme, p.fiche, p.annee)
    AND (s.ecole, s.groupe_repere, s.sexe) IS NOT DISTINCT FROM (p.ecole, p.groupe_repere, p.sexe)
