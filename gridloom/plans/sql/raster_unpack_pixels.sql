-- Every valid pixel with the position of its centre.
SELECT object_key, pixel_row, pixel_col, crs,
    affine.a * (pixel_col + 0.5) + affine.b * (pixel_row + 0.5) + affine.c AS x,
    affine.d * (pixel_col + 0.5) + affine.e * (pixel_row + 0.5) + affine.f AS y,
    bands
FROM delivered_pixels
WHERE list_max(bands) > -128
