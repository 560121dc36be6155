-- The appends of each hour once the stream has ended.
SELECT to_timestamp(floor(epoch(written_at) / 3600) * 3600) AS hour_start, year,
    count(*) AS row_count,
    count(*) FILTER (list_min(bands) = -128) AS damaged_rows,
    count(DISTINCT chunk_ref) AS chunk_count,
    count(DISTINCT written_at) AS commit_count
FROM (SELECT DISTINCT bng_ref, year, written_at, chunk_ref, bands FROM cell_rows)
GROUP BY hour_start, year
