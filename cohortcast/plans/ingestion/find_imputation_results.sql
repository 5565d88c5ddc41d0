-- The typed records of the downloaded result files.
WITH parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM download_lines
    WHERE contains(file_path, '/azureml/') AND ends_with(file_path, '.csv') AND line_no > 1
)
SELECT file_path,
    nullif(fields[1], '') AS id_client,
    nullif(fields[2], '') AS annee_prediction,
    nullif(fields[3], '') AS moment,
    nullif(fields[4], '') AS organisme,
    nullif(fields[5], '') AS fiche,
    nullif(fields[6], '') AS ecole,
    nullif(fields[7], '') AS groupe_repere,
    nullif(fields[8], '') AS annee,
    nullif(fields[9], '') AS sexe,
    if(regexp_full_match(fields[10], '-?[0-9]+(\.[0-9]+)?'), fields[10], NULL)::DOUBLE AS prediction,
    if(regexp_full_match(fields[11], '-?[0-9]+(\.[0-9]+)?'), fields[11], NULL)::DOUBLE AS prediction_probabilite
FROM parsed WHERE len(fields) = 11
