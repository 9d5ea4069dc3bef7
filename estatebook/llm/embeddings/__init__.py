"""Operators on an embeddings table with the schema ``(vec_id, embedding, label)``.

``whitening``    decorrelates the vectors; `bidiagonal` computes the SVD of its one small matrix
``negatives``    mines hard negatives; `search` builds the blocks and `pruning` searches each one
``near_copies``  clusters near-duplicates by cosine similarity; `lattice` hashes the vectors,
                 `sketches` filters out dissimilar pairs and `packs` handles dense clusters

A vector is *valid* unless it is null or empty, contains a null or non-finite element, or has a
different dimension from most others, which indicates that it came from another model.
"""
