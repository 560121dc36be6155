-- Merging loads in any order leaves the current rows.
SELECT bng_ref, year, bands, written_at
FROM current_rows
