"""Neighbourhood operators: texture, connected components, outlines, gap filling and label propagation."""
