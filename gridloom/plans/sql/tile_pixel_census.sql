-- The pixels of each raster by how many of their bands are there.
SELECT object_key,
    count(*) FILTER (list_min(bands) > -128) AS full_pixels,
    count(*) FILTER (list_min(bands) = -128 AND list_max(bands) > -128) AS damaged_pixels,
    count(*) FILTER (list_max(bands) = -128) AS nodata_pixels,
    width::BIGINT * height - count(bands) AS missing_pixels,
    (full_pixels + damaged_pixels) / (width::BIGINT * height) AS valid_share
FROM tile_headers LEFT JOIN delivered_pixels USING (object_key)
GROUP BY object_key, width, height
