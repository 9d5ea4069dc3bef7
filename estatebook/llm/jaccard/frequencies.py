"""Order each document's shingles by ascending document frequency across the corpus.

All shingles are shuffled once to build an inverted index. Two optimizations keep later stages small:

- A shingle unique to one document sorts first and cannot match, so it is only counted. Documents
  whose prefix contains only unique shingles, which is most of them, are pruned at this point.
- Shingles that occur in exactly the same documents are interchangeable. They are adjacent in the
  sort order and are shuffled as one *bundle*, whose ``weight`` is its shingle count.

A bundle's ``rank`` is its frequency on a fine-grained log scale, followed by a hash of its
documents. Its ``tag`` is the first of those documents and disambiguates hash collisions. To avoid
skew, hot shingles are partitioned by document, and each forms its own bundle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from estatebook.llm.columns import get_shuffle_partitions
from estatebook.llm.jaccard import parcels
from estatebook.llm.jaccard.bounds import Threshold
from estatebook.llm.jaccard.shingles import find_hot_shingles, compute_shingle_sets
from estatebook.llm.words import (
    splitmix64,
    offsets,
    chunk_texts,
    places,
    find_run_starts,
)

# Size of each set's parity bitmap, in 64-bit words.
PARITY_WORDS = 8

_SHINGLES_PER_GROUP = 1 << 18
_SHINGLES_PER_FLUSH = 1 << 20
# A shingle is identified by its group and a 6-byte key, giving 56 bits at the minimum group count.
_MIN_GROUPS = 256
_KEY_BYTES = 6
_HASH_BITS = 48
_PRIME = 2**31 - 1

_ORDERED_SETS_SCHEMA = """
    doc_id long, size long, typicality double, shared long, parities array<long>,
    bundles array<struct<rank: long, tag: long, start: long, weight: long>>
"""


def build_ordered_sets(
    texts: DataFrame,
    summaries: DataFrame,
    target_docs: DataFrame,
    width: int,
    threshold: Threshold,
) -> DataFrame:
    """Return the shared shingles of the ``target_docs`` ``(doc_id, size)`` that could have a match.

    ``bundles`` is sorted rarest first, and ``start`` is a bundle's offset in the full ordered set.
    ``typicality`` increases with the average frequency of a document's shingles. ``shared`` is the
    total number of shingles in its bundles. Each shared shingle flips one bit of ``parities``, so
    the Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    total_shingles, min_id, max_id = summaries.selectExpr(
        "sum(size)", "min(doc_id)", "max(doc_id)"
    ).first()
    num_partitions = get_shuffle_partitions(texts)
    required_groups = max(_MIN_GROUPS, (total_shingles or 0) / _SHINGLES_PER_GROUP)
    counter = _ShingleCounter(
        width,
        threshold,
        groups=num_partitions * math.ceil(required_groups / num_partitions),
        lowest_id=min_id or 0,
        id_bytes=(((max_id or 0) - (min_id or 0)).bit_length() + 7) // 8,
        hot=find_hot_shingles(summaries),
    )
    postings = texts.dropna(subset="doc_id").mapInArrow(counter.send, parcels.SCHEMA)
    # Groups are equal in size, so assigning them round-robin keeps the partitions balanced.
    bundles = (
        postings.repartitionById(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(
            lambda key, rows: counter.bundle(key[0].as_py(), rows), parcels.SCHEMA
        )
    )
    doc_group = counter.group_of_document(col("doc_id")).cast("int")
    sizes = target_docs.select(doc_group.alias("home"), "doc_id", "size")
    cogrouped = bundles.groupBy("group").cogroup(sizes.groupBy("home"))
    return cogrouped.applyInArrow(
        lambda rows, sizes: counter.assemble(rows, sizes), _ORDERED_SETS_SCHEMA
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """The three executor-side counting stages. Groups are sized so that each fits in memory."""

    width: int
    threshold: Threshold
    groups: int
    lowest_id: int
    id_bytes: int
    hot: tuple[np.ndarray, np.ndarray]

    @property
    def posting_widths(self) -> tuple[int, ...]:
        return _KEY_BYTES, self.id_bytes

    @property
    def bundle_widths(self) -> tuple[int, ...]:
        return self.id_bytes, 8, max(self.id_bytes, 3), 4

    def group_of_document(self, doc_id):
        """Hash document ids to groups, with identical results for arrays and Spark columns."""
        return (doc_id % _PRIME + _PRIME) * 1_583_458_089 % _PRIME % self.groups

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition the ``(shingle, document)`` postings into groups by shingle hash.

        Hot shingles are partitioned by document into a second range of groups, and keyed by their
        index in the hot list instead of their hash.
        """
        hot_keys = pd.Index(self.hot[0])
        for keys, doc_ids in self._postings(batches):
            groups = (splitmix64(keys) >> np.uint64(32)) * np.uint64(
                self.groups
            ) >> np.uint64(32)
            hot_indices = hot_keys.get_indexer(keys)
            is_hot = hot_indices >= 0
            groups[is_hot] = self.groups + self.group_of_document(doc_ids[is_hot])
            keys[is_hot] = hot_indices[is_hot]
            yield parcels.pack(
                groups, [keys, doc_ids - self.lowest_id], self.posting_widths
            )

    def bundle(self, group: int, rows: pa.Table) -> pa.Table:
        """Aggregate a group's postings into bundles and partition them by document."""
        keys, docs = parcels.unpack_records(rows, self.posting_widths)
        if group < self.groups:
            docs, ranks, tags = _rank_shared_shingles(keys, docs)
        else:
            tags, docs = _deduplicate_postings(keys, docs)
            ranks = _encode_rank(self.hot[1][tags], self.hot[0][tags])
        fields = _sum_bundle_weights(docs, ranks, tags, np.ones_like(docs))
        doc_groups = self.group_of_document(fields[0].view(np.int64) + self.lowest_id)
        return pa.Table.from_batches(
            [parcels.pack(doc_groups, fields, self.bundle_widths)]
        )

    def assemble(self, rows: pa.Table, target_docs: pa.Table) -> pa.Table:
        """Build ordered sets for target documents sharing enough shingles to meet the threshold."""
        docs, ranks, tags, weights = (
            field.view(np.int64)
            for field in _sum_bundle_weights(
                *parcels.unpack_records(rows, self.bundle_widths)
            )
        )
        run_starts = find_run_starts(docs)
        doc_ids = docs[run_starts] + self.lowest_id
        doc_offsets = np.append(run_starts, len(docs))
        target_indices = pd.Index(target_docs["doc_id"].to_numpy()).get_indexer(doc_ids)
        sizes = np.append(target_docs["size"].to_numpy(), 1)[target_indices]

        # Shared shingles sort last, so their positions are computed from the end of the set.
        weight_offsets = offsets(weights)
        starts = weight_offsets[:-1] + np.repeat(
            sizes - weight_offsets[doc_offsets[1:]], np.diff(doc_offsets)
        )
        bundles = pa.record_batch(
            {"rank": ranks, "tag": tags, "start": starts, "weight": weights}
        )
        shared_counts = np.diff(weight_offsets[doc_offsets])
        is_eligible = (target_indices >= 0) & self.threshold.is_within_reach(
            shared_counts, sizes
        )
        eligible_weights = weights * np.repeat(is_eligible, np.diff(doc_offsets))
        sets = {
            "doc_id": doc_ids,
            "size": sizes,
            "typicality": np.add.reduceat(weights * (ranks >> _HASH_BITS), run_starts)
            / sizes,
            "shared": shared_counts,
            "parities": _compute_parities(
                ranks, eligible_weights, shared_counts * is_eligible
            ),
            "bundles": pa.ListArray.from_arrays(doc_offsets, bundles.to_struct_array()),
        }
        return pa.table(sets).filter(is_eligible)

    def _postings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        buffer, count = [], 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["text"])
        ):
            keys, text_indices = compute_shingle_sets(chunk["text"], self.width)
            buffer.append((keys, chunk["doc_id"].to_numpy()[text_indices]))
            count += len(keys)
            if count >= _SHINGLES_PER_FLUSH:
                postings = tuple(map(np.concatenate, zip(*buffer)))
                buffer = []
                count = 0
                yield postings
        if count:
            yield tuple(map(np.concatenate, zip(*buffer)))


def _compute_parities(
    ranks: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Compute each set's parity bitmap from its consecutive bundles, XORing one bit per shingle."""
    num_words = PARITY_WORDS
    set_indices = np.arange(len(sizes) + 1)
    shingle_hashes = splitmix64(
        splitmix64(ranks).view(np.int64).repeat(weights) + places(weights)
    )
    word_indices, bit_indices = np.divmod(
        shingle_hashes.view(np.int64) % (64 * num_words), 64
    )
    bitmaps = np.zeros(len(sizes) * num_words, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        num_words * set_indices[:-1].repeat(sizes) + word_indices,
        1 << bit_indices,
    )
    return pa.ListArray.from_arrays(num_words * set_indices, bitmaps)


def _rank_shared_shingles(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the document, rank and tag of each posting whose shingle is in multiple documents."""
    is_shared = pd.Index(keys).duplicated(keep=False)
    keys, docs = _deduplicate_postings(keys[is_shared], docs[is_shared])
    run_starts = find_run_starts(keys)
    frequencies = np.diff(run_starts, append=len(keys))
    ranks = _encode_rank(frequencies, np.add.reduceat(splitmix64(docs), run_starts))
    return docs, np.repeat(ranks, frequencies), np.repeat(docs[run_starts], frequencies)


def _encode_rank(frequencies: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    log_frequencies = (256 * np.log2(frequencies)).astype(np.uint64)
    return log_frequencies << np.uint64(_HASH_BITS) | hashes >> np.uint64(
        64 - _HASH_BITS
    )


def _deduplicate_postings(
    keys: np.ndarray, docs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, keys))
    order = order[find_run_starts(keys[order], docs[order])]
    return keys[order], docs[order]


def _sum_bundle_weights(
    docs: np.ndarray, ranks: np.ndarray, tags: np.ndarray, weights: np.ndarray
) -> list:
    """Sum weights per document and bundle, returning records sorted by document, then rank."""
    order = np.lexsort((ranks, docs))
    run_starts = find_run_starts(docs[order], ranks[order], tags[order])
    first_indices = order[run_starts]
    return [
        docs[first_indices],
        ranks[first_indices],
        tags[first_indices],
        np.add.reduceat(weights[order], run_starts),
    ]
