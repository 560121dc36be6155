"""Structured Streaming jobs that keep tables up to date as entries, blocks, cells and points arrive.

No job sets a watermark: late rows and late duplicates are processed like any others, so the final tables
do not depend on arrival order or batch boundaries.
"""
