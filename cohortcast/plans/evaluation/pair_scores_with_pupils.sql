-- The latest score of each key beside the facts of its pupil row.
WITH scores AS (
    FROM risk_scores
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
            type_dataset
        ORDER BY scored_at DESC, score_id DESC
    ) = 1
), pupils AS (
    SELECT DISTINCT ['ERE4P', id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe]
            AS row_key,
        ind_echec_ecriture_examen AS label, resultat_examen AS exam_mark, note_passage_examen_ecriture AS pass_mark,
        resultat_final_3e_ecrire AS mark_0, resultat_ecriture_etape_1_4e_annee AS mark_1,
        resultat_ecriture_etape_2_4e_annee AS mark_2, ind_francophone, ind_ehdaa
    FROM pupils_g4
    UNION ALL
    SELECT DISTINCT ['ERE6P', id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe],
        ind_echec_ecriture_examen, res_examen, note_passage_examen_ecriture,
        res_final_5e_ecrire, res_etape_1_ecrire, res_etape_2_ecrire, ind_francophone, ind_ehdaa
    FROM pupils_g6
)
SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe, type_dataset,
    score_id, if(isnan(prediction_probabilite), NULL, prediction_probabilite) AS prediction_probabilite,
    if(isnan(label), NULL, label) AS ind_echec_ecriture_examen,
    if(isnan(COLUMNS('^(.*mark.*)$')), NULL, COLUMNS('^(.*mark.*)$')) AS '\1',
    ind_francophone, ind_ehdaa, row_key IS NOT NULL AS has_pupil
FROM scores
LEFT JOIN pupils ON row_key IS NOT DISTINCT FROM
    [sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe]
