-- The four splits of each grade-4 cohort, every measure scaled by the split that its model is fitted on.
WITH dated AS (
    SELECT DISTINCT *,
        max(annee) FILTER (annee < annee_prediction AND ind_echec_ecriture_examen IN (0, 1))
            OVER (PARTITION BY id_client, annee_prediction, moment) AS validation_year
    FROM pupils_g4
), splits AS (
    SELECT *, 'train' AS split_name FROM dated WHERE annee < annee_prediction
    UNION ALL SELECT *, 'test' FROM dated WHERE annee = annee_prediction
    UNION ALL SELECT *, 'subset_train' FROM dated WHERE annee < validation_year
    UNION ALL SELECT *, 'subset_test' FROM dated WHERE annee = validation_year
), known AS (
    SELECT *, if(isnan(COLUMNS('^(age_|nb_|resultat_.*(3e|etape)).*')::DOUBLE), NULL,
        COLUMNS('^(age_|nb_|resultat_.*(3e|etape)).*')::DOUBLE) AS "known_\0"
    FROM splits
)
SELECT id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe, split_name,
    ind_francophone, ind_ehdaa, ind_plan_intervention,
    (COLUMNS('^known_(.*)') - median(if(split_name LIKE '%train', COLUMNS('^known_(.*)'), NULL)) OVER pair)
        / coalesce(nullif(
            max(if(split_name LIKE '%train', COLUMNS('^known_(.*)'), NULL)) OVER pair
            - min(if(split_name LIKE '%train', COLUMNS('^known_(.*)'), NULL)) OVER pair, 0), 1) AS "\1",
    if(isnan(ind_echec_ecriture_examen), NULL, ind_echec_ecriture_examen) AS ind_echec_ecriture_examen
FROM known WINDOW pair AS (PARTITION BY id_client, annee_prediction, moment, split_name LIKE 'subset%')
