"""An exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Identical shingle sets are deduplicated, and sets with too many shingles that occur nowhere else are pruned
   (``prefixes``).
2. The remaining sets are grouped into tiles, one per rare passage and size band. Within a tile, popcounts of
   hashed bitmaps give an upper bound on each pair's overlap (``tiles``).
3. Candidate pairs are verified by intersecting their sorted arrays, then form connected components (``join``).

Every filter is exact. Shingles are stored as 64-bit hashes, so for two documents of n words, a hash collision
miscounts a shingle with a probability of about n * n / 2^64.
"""

from gridloom.llm.jaccard.join import (
    Links,
    drop_near_copies,
    similar_groups,
    similar_pairs,
)

__all__ = ["Links", "drop_near_copies", "similar_groups", "similar_pairs"]
