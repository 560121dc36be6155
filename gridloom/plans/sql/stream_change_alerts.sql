-- The alerts left standing once the stream has ended.
SELECT bng_ref, year, distance, greatest(written_at, written_at_before) AS raised_at
FROM year_pairs
WHERE distance > 0.3
