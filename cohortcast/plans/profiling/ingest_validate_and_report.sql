-- The report on the valid rows of the newest deliveries. Names and types are taken from the pupil tables.
WITH declared AS (
    SELECT 'ERE4P' AS sujet, list(column_name) AS names, list(column_type) AS types FROM (DESCRIBE pupils_g4)
    UNION ALL
    SELECT 'ERE6P', list(column_name), list(column_type) FROM (DESCRIBE pupils_g6)
), parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM incoming_lines
    WHERE ends_with(file_path, '_raw.csv')
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_path)
), records AS (
    SELECT sujet, r.delivery_id, r.line_no, names, types, r.fields, map(names, r.fields) AS record
    FROM parsed r
    JOIN parsed h ON h.delivery_id = r.delivery_id AND h.line_no = 1
    JOIN declared ON h.line_text = array_to_string(names, ',')
        AND starts_with(split_part(h.file_path, '/', -1), sujet || '_')
    WHERE len(r.fields) = len(names) AND list_bool_and(list_transform(r.fields, lambda f, i: CASE types[i]
        WHEN 'BIGINT' THEN regexp_full_match(f, '-?[0-9]{1,18}')
        WHEN 'DOUBLE' THEN f IN ('', 'NaN') OR regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')
        ELSE i > 6 OR f != ''
    END))
    QUALIFY row_number() OVER (
        PARTITION BY sujet, r.fields[1:6], record['ecole'], record['groupe_repere'], record['sexe']
        ORDER BY r.delivery_id DESC, r.line_no DESC
    ) = 1
), cells AS (
    SELECT * EXCLUDE (field), if(field = 'NaN' OR type = 'VARCHAR', NULL, TRY_CAST(field AS DOUBLE)) AS value
    FROM (
        SELECT struct_pack(sujet, id_client := fields[1], annee_prediction := fields[2], moment := fields[3]) AS cohort,
            fields[6] AS annee, delivery_id, line_no,
            unnest(names) AS feature, unnest(types) AS type, unnest(fields) AS field
        FROM records
    )
), verdicts AS (
    SELECT delivery_id, line_no, (
        bool_or(annee > cohort.annee_prediction)
        OR bool_or(regexp_matches(feature, '^(res|note_passage)') AND value NOT BETWEEN 0 AND 100)
        OR bool_or(starts_with(feature, 'nb_') AND value < 0)
        OR bool_or(regexp_extract(feature, '\D._etape_(\d)', 1) > cohort.moment AND value IS NOT NULL)
        OR max(value) FILTER (feature = 'ind_echec_ecriture_examen') = (
            max(value) FILTER (feature IN ('resultat_examen', 'res_examen'))
            >= max(value) FILTER (feature = 'note_passage_examen_ecriture')
        )::INT
    ) IS NOT TRUE AS is_valid
    FROM cells GROUP BY ALL
), measures AS (
    SELECT cohort, annee, feature, is_valid, if(is_valid, value, NULL) AS value
    FROM cells JOIN verdicts USING (delivery_id, line_no)
    WHERE feature IN ('age_30_septembre', 'nb_annees_redoublees')
        OR type = 'DOUBLE' AND NOT regexp_matches(feature, '_examen$|^note_passage')
), boxes AS (
    SELECT cohort, annee, feature, count(*) FILTER (is_valid) AS n_rows, count(*) FILTER (NOT is_valid) AS n_invalid,
        count(value) AS n_values, avg(value) AS mean_value,
        quantile_cont(value, 0.25) AS q25, median(value) AS q50, quantile_cont(value, 0.75) AS q75
    FROM measures GROUP BY ALL
), so_far AS (
    SELECT boxes.*, value,
        if(measures.annee = boxes.annee, value BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25), NULL)
            AS inside
    FROM boxes JOIN measures USING (cohort, feature)
    WHERE measures.annee <= boxes.annee
)
SELECT cohort.*, annee, feature, n_rows, n_invalid, n_values, mean_value, q25, q50, q75,
    min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers,
    median(value) AS centre, if(max(value) = min(value), 1, max(value) - min(value)) AS spread
FROM so_far GROUP BY ALL
