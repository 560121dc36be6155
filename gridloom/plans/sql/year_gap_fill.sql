-- The missing years of each cell, on the straight line between the years around them.
WITH spans AS (
    SELECT bng_ref, lag(year) OVER cell AS year_before, lag(vector) OVER cell AS earlier,
        year AS year_after, vector AS later
    FROM complete_rows
    WINDOW cell AS (PARTITION BY bng_ref ORDER BY year)
)
SELECT bng_ref, year, year_before, year_after,
    list_transform(earlier, lambda x, band: x + (later[band] - x) * (year - year_before) / (year_after - year_before))
        AS embedding
FROM (SELECT *, unnest(range(year_before + 1, year_after))::SMALLINT AS year FROM spans)
