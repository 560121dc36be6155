-- Rows, cells, repeats and conflicts by year.
SELECT year,
    sum(copies)::BIGINT AS row_count,
    count(*) AS cell_count,
    count(*) FILTER (copies > 1) AS repeated_cells,
    count(*) FILTER (versions > 1) AS conflicting_cells,
    (SELECT count(*) FROM grid_cells) AS total_rows
FROM (SELECT bng_ref, year, count(*) AS copies, count(DISTINCT bands) AS versions FROM cell_rows GROUP BY ALL)
GROUP BY year
ORDER BY year
