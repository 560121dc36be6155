-- Each cell's distance from the year before, and the band that moved most.
SELECT bng_ref, year, distance, distance > 0.3 AS changed,
    (list_position(list_transform(moves, lambda x: x >= list_max(moves) - 1e-9), true) - 1)::INTEGER AS top_band
FROM (SELECT *, list_transform(vector, lambda x, band: abs(x - vector_before[band])) AS moves FROM year_pairs)
