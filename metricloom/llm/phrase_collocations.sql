WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])) AS phrase
        FROM pieces, range(1, 6) sizes (size)
    )
    GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT lang, phrase AS words, array_to_string(phrase, ' ') AS phrase, f AS a FROM frequent WHERE len(phrase) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND longer.a >= c.a AND len(longer.words) > len(c.words)
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.phrase = words[:k]
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.phrase = words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
