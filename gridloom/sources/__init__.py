"""Readers for input tables and raster files, and writers for cell tables."""
