"""Small input tables and naive reference implementations of the jobs, independent of the library's logic."""
