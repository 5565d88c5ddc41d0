WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size, unnest([
            array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)
        ]) AS phrase
        FROM pieces, range(1, 4) AS sizes(size)
    )
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, k,
        array_to_string(string_split(phrase, ' ')[:k], ' ') AS first_part,
        array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS rest
    FROM counts, range(1, 3) AS places(k)
    WHERE f >= 10 AND k < size
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, x.f AS l, y.f AS r,
        ((1000000::HUGEINT * a * a) // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts
    JOIN counts x ON x.lang = cuts.lang AND x.phrase = first_part
    JOIN counts y ON y.lang = cuts.lang AND y.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), held AS (
    SELECT lang, unnest([first_part, rest]) AS phrase, a AS longer FROM cuts
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM held WHERE held.lang = weakest.lang AND held.phrase = weakest.phrase AND 100 * longer >= 50 * a)
QUALIFY rank <= 2000
