-- The last row of each cell and year that was written by the job's default moment.
SELECT bng_ref, year, bands, written_at
FROM cell_rows
WHERE written_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY bng_ref, year ORDER BY written_at DESC) = 1
