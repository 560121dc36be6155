-- How much of each raster has been delivered once the stream has ended.
WITH positions AS (
    SELECT object_key, ceil(width / block_size)::BIGINT * ceil(height / block_size)::BIGINT AS blocks_expected,
        count(*) FILTER (NOT sound) AS bad, min(fetched_at) AS first_at, min(fetched_at) FILTER (sound) AS sound_at
    FROM deliveries
    GROUP BY object_key, blocks_expected, block_row, block_col
)
SELECT object_key, blocks_expected,
    count(sound_at) AS blocks_received,
    sum(bad)::BIGINT AS bad_deliveries,
    min(first_at) AS first_fetched_at,
    if(blocks_received = blocks_expected, max(sound_at), NULL) AS completed_at
FROM positions
GROUP BY object_key, blocks_expected
