-- The narrowest type that holds all values of each delivered column.
WITH parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM incoming_lines
    WHERE ends_with(file_path, '.csv')
), headings AS (
    SELECT delivery_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM parsed WHERE line_no = 1
), cells AS (
    SELECT r.delivery_id, generate_subscripts(r.fields, 1)::INT AS column_no, unnest(r.fields) AS field
    FROM parsed r JOIN parsed h ON h.delivery_id = r.delivery_id AND h.line_no = 1
    WHERE r.line_text NOT IN ('', h.line_text) AND len(r.fields) = len(h.fields)
)
SELECT delivery_id, column_no, column_name, count(field) AS n_values,
    CASE
        WHEN count(field) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    inferred_type IN ('bigint', 'double') AND bool_or(regexp_matches(field, '^0[0-9]')) AS loses_zeros
FROM headings LEFT JOIN (FROM cells WHERE field NOT IN ('', 'NaN')) USING (delivery_id, column_no)
GROUP BY delivery_id, column_no, column_name
