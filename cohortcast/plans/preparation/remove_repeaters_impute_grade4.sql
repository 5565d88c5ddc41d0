-- Grade-4 rows without repeaters, the missing 2020 labels taken from the downloaded results.
WITH kept AS (
    SELECT DISTINCT * FROM pupils_g4
    QUALIFY annee = min(annee) OVER (PARTITION BY id_client, annee_prediction, moment, organisme, fiche)
), parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM download_lines
    WHERE contains(file_path, '/azureml/') AND ends_with(file_path, '.csv') AND line_no > 1
        AND starts_with(split_part(file_path, '/', -1), 'ERE4P_')
), predictions AS (
    SELECT fields[1] AS id_client, fields[4] AS organisme, fields[5] AS fiche, fields[8] AS annee,
        max(fields[10])::DOUBLE AS prediction
    FROM parsed WHERE len(fields) = 11 AND fields[10] IN ('0.0', '1.0') GROUP BY ALL
), labels AS (
    SELECT *, if(isnan(ind_echec_ecriture_examen), NULL, ind_echec_ecriture_examen) AS original,
        annee = '2020' AND annee < annee_prediction AND original IS NULL AND prediction IS NOT NULL AS imputed
    FROM kept LEFT JOIN predictions USING (id_client, organisme, fiche, annee)
)
SELECT id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
    original AS ind_echec_ecriture_examen_original,
    if(imputed, prediction, original) AS ind_echec_ecriture_examen,
    imputed
FROM labels
