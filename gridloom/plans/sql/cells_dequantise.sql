-- Every row with the numbers that its bands stand for.
SELECT bng_ref, year, vector AS bands, easting, northing, chunk_ref, written_at
FROM cell_rows
