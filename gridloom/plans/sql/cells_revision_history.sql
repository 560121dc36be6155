-- The stretches of time in which each cell and year kept its bands.
WITH writes AS (
    SELECT *, lag(bands) OVER (PARTITION BY bng_ref, year ORDER BY written_at) AS bands_before
    FROM (SELECT DISTINCT bng_ref, year, written_at, bands FROM cell_rows)
),
numbered AS (
    SELECT *,
        count(*) FILTER (bands IS DISTINCT FROM bands_before)
            OVER (PARTITION BY bng_ref, year ORDER BY written_at) AS revision,
        list_sum(list_transform(bands, lambda v, band: (v <> bands_before[band])::INTEGER)) AS changed
    FROM writes
)
SELECT bng_ref, year, revision::INTEGER AS revision,
    min(written_at) AS valid_from,
    lead(min(written_at)) OVER (PARTITION BY bng_ref, year ORDER BY revision) AS valid_to,
    count(*) AS write_count,
    first(changed ORDER BY written_at)::INTEGER AS bands_changed
FROM numbered
GROUP BY bng_ref, year, revision
