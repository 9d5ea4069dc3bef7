"""Exact Jaccard similarity self-join on word n-grams, using rarest-first prefix filtering.

Based on PPJoin+ (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008):

1. `shingles` summarizes each document's set of n-grams. Identical sets are joined only once.
2. `frequencies` counts every n-gram across the corpus and sorts each set by ascending frequency.
3. `candidates` joins the sets on their prefixes, applying the length and positional filters.
4. `verification` applies the suffix filter and computes the overlap once per remaining pair.

`join` orchestrates these stages. N-grams are compared by hashes of at least 56 bits.
"""

from estatebook.llm.jaccard.join import JaccardJoin, drop_near_copies

__all__ = ["JaccardJoin", "drop_near_copies"]
