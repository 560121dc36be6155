-- The squares, tasks and greatest number of rows of each accepted request.
WITH clipped AS (
    SELECT *, greatest(box[1], 0) AS minx, greatest(box[2], 0) AS miny,
        least(box[3], 700000) AS maxx, least(box[4], 1300000) AS maxy
    FROM checked_requests WHERE status = 'ok'
)
SELECT request_id,
    CASE WHEN minx < maxx AND miny < maxy
        THEN (ceil(maxx / side) - floor(minx / side)) * (ceil(maxy / side) - floor(miny / side))
        ELSE 0 END::BIGINT AS square_count,
    len(year_list)::INTEGER AS year_count,
    square_count * year_count AS task_count,
    task_count * (side // 10) * (side // 10) AS max_rows
FROM clipped
