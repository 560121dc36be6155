-- The mean vector of the square that each lookup names. A cell lies in the square if its reference
-- has the square's letters and begins, on each axis, with the square's digits.
WITH typed AS (
    SELECT DISTINCT lookup_id, year AS year_asked,
        upper(regexp_extract(replace(grid_ref, ' ', ''), '^[A-HJ-Za-hj-z]{2}([0-9][0-9]){0,5}$')) AS ref
    FROM ref_lookups
),
squares AS (
    SELECT *, len(ref) // 2 - 1 AS digits,
        instr('ABCDEFGHJKLMNOPQRSTUVWXYZ', ref[1]) - 1 AS major,
        instr('ABCDEFGHJKLMNOPQRSTUVWXYZ', ref[2]) - 1 AS minor,
        ref <> '' AND major % 5 * 5 + minor % 5 BETWEEN 10 AND 16 AND major // 5 * 5 + minor // 5 BETWEEN 7 AND 19 AS good
    FROM typed
),
answers AS (
    SELECT lookup_id, year, count(*) AS cell_count, list(vector) AS vectors
    FROM squares
    JOIN complete_rows ON good AND left(bng_ref, 2) = left(ref, 2) AND year = coalesce(year_asked, year)
        AND starts_with(substr(bng_ref, 3, 4), left(substr(ref, 3, digits), 4))
        AND starts_with(substr(bng_ref, 7, 4), left(substr(ref, 3 + digits), 4))
    GROUP BY lookup_id, year
    QUALIFY year = max(year) OVER (PARTITION BY lookup_id)
)
SELECT lookup_id,
    CASE WHEN good IS NOT TRUE THEN 'bad_ref' WHEN year IS NULL THEN 'no_data' ELSE 'ok' END AS status,
    year AS year_used,
    coalesce(cell_count, 0) AS cell_count,
    list_transform(vectors[1], lambda x, band: list_avg(list_transform(vectors, lambda v: v[band]))) AS mean_vector
FROM squares LEFT JOIN answers USING (lookup_id)
