-- The failure zone, or success, of every pupil row.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, *, resultat_examen AS exam_mark,
        [resultat_final_3e_ecrire, resultat_ecriture_etape_1_4e_annee, resultat_ecriture_etape_2_4e_annee] AS marks
    FROM pupils_g4
    UNION ALL BY NAME
    SELECT 'ERE6P' AS sujet, *, res_examen AS exam_mark,
        [res_final_5e_ecrire, res_etape_1_ecrire, res_etape_2_ecrire] AS marks
    FROM pupils_g6
), marked AS (
    SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        if(isnan(ind_echec_ecriture_examen), NULL, ind_echec_ecriture_examen) AS label,
        if(isnan(exam_mark), NULL, exam_mark) AS exam_mark,
        CASE
            WHEN moment = '2' AND count(if(isnan(marks[3]), NULL, marks[3])) OVER cohort > 0 THEN 3
            WHEN moment != '0' AND count(if(isnan(marks[2]), NULL, marks[2])) OVER cohort > 0 THEN 2
            ELSE 1
        END AS mark_no,
        if(isnan(marks[mark_no]), NULL, marks[mark_no]) AS writing_mark
    FROM pupils WINDOW cohort AS (PARTITION BY sujet, id_client, annee_prediction, moment)
)
SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
    if(sujet = 'ERE4P',
        ['resultat_final_3e_ecrire', 'resultat_ecriture_etape_1_4e_annee', 'resultat_ecriture_etape_2_4e_annee'],
        ['res_final_5e_ecrire', 'res_etape_1_ecrire', 'res_etape_2_ecrire'])[mark_no] AS mark_column,
    writing_mark,
    label AS ind_echec_ecriture_examen,
    CASE
        WHEN label = 0 THEN 4
        WHEN writing_mark > 59 AND writing_mark <= 73 THEN 2
        WHEN writing_mark > 73 AND writing_mark <= 100 THEN 3
        ELSE 1
    END AS zone_no,
    replace(['Zone 1|0% à 59%', 'Zone 2|60% à 73%', 'Zone 3|74% à 100%', 'Reussite'][zone_no], '|', chr(10))
        AS zone_echec
FROM marked
