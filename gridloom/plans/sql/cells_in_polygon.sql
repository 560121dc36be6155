-- The rows whose squares touch the job's default polygon, which is a rectangle.
SELECT bng_ref, year, easting, northing, written_at, bands
FROM cell_rows
WHERE easting <= 532322 AND easting + 10 >= 526975 AND northing <= 181313 AND northing + 10 >= 176872
