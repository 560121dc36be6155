-- The cells of each chunk and year, and those that came or went since the year before.
SELECT chunk_ref, year::SMALLINT AS year,
    count(*) FILTER (year IN years) AS cell_count,
    cell_count / 1000000 AS coverage,
    count(*) FILTER (year IN years AND year - 1 NOT IN years) AS gained_cells,
    count(*) FILTER (year NOT IN years AND year - 1 IN years) AS lost_cells
FROM (
    SELECT *, unnest(range(2017, 2026)) AS year
    FROM (SELECT chunk_ref, list(DISTINCT year) AS years FROM grid_cells GROUP BY chunk_ref, bng_ref)
)
GROUP BY chunk_ref, year
