-- The mean direction of the vectors in each square of 100 km down to 100 m, as raw bands.
WITH elements AS (
    SELECT left(bng_ref, 2 + digits) || substr(bng_ref, 7, digits) AS square_ref, year, digits,
        unnest(range(64)) AS band, unnest(list_transform(bands, lambda v: v::INTEGER * abs(v))) AS signed_square
    FROM (SELECT *, unnest(range(4)) AS digits FROM complete_rows)
),
band_sums AS (
    SELECT square_ref, year, digits, band, count(*) AS cell_count, sum(signed_square) / pow(127.5, 2) AS total
    FROM elements GROUP BY ALL
),
squares AS (
    SELECT square_ref, year, digits, cell_count, list(total ORDER BY band) AS totals, sqrt(sum(total * total)) AS norm
    FROM band_sums GROUP BY ALL
)
SELECT square_ref, year, pow(10, 5 - digits)::INTEGER AS side_m, cell_count,
    list_transform(totals, lambda x: if(norm = 0, 0, sign(x) * least(round(127.5 * sqrt(abs(x) / norm)), 127))::TINYINT)
        AS bands,
    norm / cell_count AS mean_length
FROM squares
