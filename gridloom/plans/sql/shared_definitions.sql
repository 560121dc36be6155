-- Every row of the cell table, with its raw bands as one list and as the vector they stand for.
cell_rows AS (
    SELECT bng_ref, year, easting, northing, chunk_ref, written_at,
        [
            a00, a01, a02, a03, a04, a05, a06, a07, a08, a09, a10, a11, a12, a13, a14, a15,
            a16, a17, a18, a19, a20, a21, a22, a23, a24, a25, a26, a27, a28, a29, a30, a31,
            a32, a33, a34, a35, a36, a37, a38, a39, a40, a41, a42, a43, a44, a45, a46, a47,
            a48, a49, a50, a51, a52, a53, a54, a55, a56, a57, a58, a59, a60, a61, a62, a63
        ] AS bands,
        list_transform(bands, lambda v: CASE WHEN v <> -128 THEN sign(v) * pow(v / 127.5::DOUBLE, 2) END) AS vector
    FROM grid_cells
),

-- The row of each cell and year that was written last.
current_rows AS (
    SELECT * FROM cell_rows
    QUALIFY row_number() OVER (PARTITION BY bng_ref, year ORDER BY written_at DESC) = 1
),

-- The current rows whose vector has all its bands and a direction.
complete_rows AS (
    SELECT * FROM current_rows
    WHERE list_min(bands) > -128 AND (list_min(bands) <> 0 OR list_max(bands) <> 0)
),

-- Each complete row beside that of the year just before.
year_pairs AS (
    SELECT later.*, earlier.vector AS vector_before, earlier.written_at AS written_at_before,
        1 - list_cosine_similarity(later.vector, earlier.vector) AS distance
    FROM complete_rows later
    JOIN complete_rows earlier ON earlier.bng_ref = later.bng_ref AND earlier.year = later.year - 1
),

-- Each delivery of a raster with a header, once.
deliveries AS (
    SELECT DISTINCT *,
        block_row >= 0 AND block_row::BIGINT * block_size < height
            AND block_col >= 0 AND block_col::BIGINT * block_size < width
            AND coalesce(octet_length(pixels), 0) = 64::HUGEINT * block_size * block_size AS sound
    FROM raster_blocks JOIN tile_headers USING (object_key)
),

-- The signed bytes of each block position's latest sound delivery.
delivered_bytes AS (
    SELECT * EXCLUDE (pixels), unnest(range(octet_length(pixels))) AS place,
        (('0x' || unnest(regexp_extract_all(hex(pixels), '..')))::INTEGER + 128) % 256 - 128 AS value
    FROM (
        SELECT * FROM deliveries WHERE sound
        QUALIFY row_number() OVER (PARTITION BY object_key, block_row, block_col ORDER BY fetched_at DESC) = 1
    )
),

-- The pixels in those bytes, valid or not, without padding.
delivered_pixels AS (
    SELECT object_key, crs, affine,
        (block_row * block_size + place // block_size % block_size)::INTEGER AS pixel_row,
        (block_col * block_size + place % block_size)::INTEGER AS pixel_col,
        list(value::TINYINT ORDER BY place) AS bands
    FROM delivered_bytes
    WHERE pixel_row < height AND pixel_col < width
    GROUP BY ALL
),

-- Each request with its lists parsed, or null where they do not parse, and its status.
checked_requests AS (
    SELECT request_id, resampling, coalesce(chunk_size, 10000) AS side,
        CASE WHEN regexp_full_match(trim(trim(bounds, ' '), ','), whole_numbers)
            THEN string_split(trim(trim(bounds, ' '), ','), ',')::INTEGER[] END AS box,
        CASE WHEN regexp_full_match(trim(trim(years, ' '), ','), whole_numbers)
            THEN list_sort(list_distinct(string_split(trim(trim(years, ' '), ','), ',')::INTEGER[])) END AS year_list,
        CASE
            WHEN year_list IS NULL THEN 'bad_years'
            WHEN box IS NULL THEN 'bad_bounds'
            WHEN side <= 0 OR side % 1000 <> 0 THEN 'bad_chunk_size'
            WHEN len(box) <> 4 THEN 'bounds_count'
            WHEN box[1] >= box[3] OR box[2] >= box[4] THEN 'bounds_order'
            ELSE 'ok'
        END AS status
    FROM (SELECT *, ' *[+-]?[0-9]{1,9} *(, *[+-]?[0-9]{1,9} *)*' AS whole_numbers FROM run_requests)
)
