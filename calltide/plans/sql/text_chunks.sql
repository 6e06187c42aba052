-- Greedy word wrap. `cuts` runs alongside the text and has a bar under the last character of each piece.
-- needs: texts
WITH RECURSIVE flattened AS (
    SELECT digest, width, regexp_replace(array_to_string(list_transform(parts, lambda part, number:
        part || CASE WHEN number < len(parts)
            THEN repeat(' ', 8 - length(regexp_extract(part, '[^\r\n]*$')) % 8) ELSE ''
        END
    ), ''), '[\n\v\f\r]', ' ', 'g') AS flat
    FROM (SELECT *, string_split(text, chr(9)) AS parts FROM texts WHERE text != '')
),
runs AS (
    SELECT digest, width, unnest(parts) AS run, generate_subscripts(parts, 1) AS run_no
    FROM (SELECT digest, width, regexp_extract_all(flat, ' +|[^ ]+') AS parts FROM flattened)
),
run_cuts AS (
    SELECT run, string_agg(CASE
        WHEN cut = length(run)
            OR regexp_matches(tried, '[\pL\p{Nl}\p{No}_]-?[\pL\p{Nl}\p{No}_]- [\pL\p{Nl}\p{No}_]-?[\pL\p{Nl}\p{No}_]')
            OR regexp_matches(tried, '[\pL\pN_!"''&.,?]( --+|--+ )[\pL\pN_]')
        THEN '|' ELSE '.'
    END, '' ORDER BY cut) AS cuts
    FROM (
        SELECT run, cut, left(run, cut) || ' ' || substr(run, cut + 1) AS tried
        FROM (SELECT run, unnest(generate_series(1, length(run))) AS cut FROM (SELECT DISTINCT run FROM runs))
    )
    GROUP BY run
),
marked AS (
    FROM flattened JOIN (
        SELECT digest, width, string_agg(cuts, '' ORDER BY run_no) AS cuts
        FROM runs JOIN run_cuts USING (run)
        GROUP BY ALL
    ) USING (digest, width)
),
wrapped AS (
    SELECT digest, width, flat, cuts, 0 AS n_chunks, '' AS chunk FROM marked
    UNION ALL
    SELECT digest, width, substr(rest, taken + 1), substr(rest_cuts, taken + 1), n_chunks + (line != '')::INT, line
    FROM (
        SELECT *, left(rest, CASE
            WHEN regexp_full_match(rest[last_piece + 1:taken], '[\pZ\x1c-\x1f\x85]*') THEN last_piece ELSE taken
        END) AS line
        FROM (
            SELECT *,
                nullif(length(regexp_extract(rest[fitting + 1:width], '^-*[^-].*-')), 0) AS to_hyphen,
                CASE WHEN over_wide THEN coalesce(fitting + to_hyphen, width) ELSE fitting END AS taken,
                CASE WHEN over_wide THEN fitting ELSE length(rtrim(left(rest_cuts, fitting - 1), '.')) END AS last_piece
            FROM (
                SELECT *,
                    length(rtrim(left(rest_cuts, width), '.')) AS fitting,
                    instr(substr(rest_cuts, fitting + 1), '|') > width AS over_wide
                FROM (
                    SELECT digest, width, n_chunks, instr(cuts, '|') AS first_piece,
                        CASE WHEN n_chunks > 0 AND regexp_full_match(left(flat, first_piece), '[\pZ\x1c-\x1f\x85]*')
                            THEN first_piece ELSE 0
                        END AS skipped,
                        substr(flat, skipped + 1) AS rest,
                        substr(cuts, skipped + 1) AS rest_cuts
                    FROM wrapped
                    WHERE flat != ''
                )
            )
        )
    )
)
SELECT digest, width, n_chunks - 1 AS chunk_index, chunk FROM wrapped WHERE chunk != ''
