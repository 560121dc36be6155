-- The split of each cell's years that explains most of its variance.
WITH elements AS (
    SELECT bng_ref, year, unnest(range(64)) AS band, unnest(vector) AS x FROM complete_rows
),
band_splits AS (
    SELECT bng_ref, split.year AS break_year,
        count(*) AS n,
        count(*) FILTER (e.year < split.year) AS n1,
        avg(x) FILTER (e.year < split.year) - avg(x) FILTER (e.year >= split.year) AS shift,
        var_pop(x) FILTER (e.year < split.year) AS variance1,
        var_pop(x) FILTER (e.year >= split.year) AS variance2
    FROM complete_rows split JOIN elements e USING (bng_ref)
    GROUP BY bng_ref, split.year, band
),
splits AS (
    SELECT bng_ref, n::INTEGER AS year_count, break_year,
        sum(n1 * (n - n1) / n * shift * shift) AS gain,
        sum(n1 * variance1 + (n - n1) * variance2) AS residual
    FROM band_splits
    WHERE n >= 4 AND n1 > 0
    GROUP BY bng_ref, n, break_year
    QUALIFY gain >= max(gain) OVER (PARTITION BY bng_ref) - 1e-9
)
SELECT * FROM splits
QUALIFY break_year = min(break_year) OVER (PARTITION BY bng_ref)
