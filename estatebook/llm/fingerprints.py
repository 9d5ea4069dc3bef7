"""Merkle tree text fingerprints: equal roots mean equal texts, and differing subtrees locate edits.

The root's children are sections, and a section's children are paragraphs, one per line. The leaves
are a paragraph's sentences, so edits can also be located within a long paragraph. The leaves cover
every character, including whitespace.

A section starts at a Markdown heading. Content-defined chunking also ends a section after one in
eight paragraphs on average, based on their digests. This splits plain prose into sections too, and
keeps later boundaries stable after an insertion.

All functions operate row by row on full texts of any length, so they need no shuffle and give
duplicate rows identical results. Null text is treated as an empty string.
"""

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, sha2
from pyspark.sql.pandas.types import from_arrow_type

from estatebook.llm.columns import sanitize_text

_DIGEST_BYTES = 16
_PARAGRAPHS_PER_SECTION = 8
_PARAGRAPH = re.compile(r"[^\n]*\n+|[^\n]+")
_SENTENCE = re.compile(r"[^.!?。]*[.!?。]+\s*|[^.!?。]+")
_HEADING = re.compile(r"#{1,6} ")

# Nodes are stored in pre-order: concatenated digests, lengths in code points, subtree node counts.
_TREE_TYPE = pa.struct(
    {
        "root": pa.string(),
        "digests": pa.binary(),
        "lengths": pa.list_(pa.int32()),
        "nodes": pa.list_(pa.int32()),
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

_Subtree = list[tuple[bytes, int, int]]


def build_merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a storable struct whose ``root`` field is the fingerprint."""

    @arrow_udf(from_arrow_type(_TREE_TYPE))
    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array([_build_tree(text.as_py()) for text in texts], _TREE_TYPE)

    return build_trees(sanitize_text(text))


def find_edited_spans(tree: Column | str, other_tree: Column | str) -> Column:
    """Return the ``(start, end)`` code point ranges of the first text missing from the second.

    Only differing subtrees are traversed. Moved text does not count as an edit. Returns null if
    either tree is null.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def locate_edits(trees: pa.Array, other_trees: pa.Array) -> pa.Array:
        return pa.array(
            [
                pair and _diff_trees(*pair)
                for pair in _iter_tree_pairs(trees, other_trees)
            ],
            _SPANS_TYPE,
        )

    return locate_edits(tree, other_tree)


def tree_similarity(tree: Column | str, other_tree: Column | str) -> Column:
    """Return the fraction of both texts covered by shared subtrees, or 1 if both are empty.

    Returns null if either tree is null.
    """

    @arrow_udf("double")
    def compare_trees(trees: pa.Array, other_trees: pa.Array) -> pa.Array:
        return pa.array(
            [
                pair and _compute_similarity(*pair)
                for pair in _iter_tree_pairs(trees, other_trees)
            ],
            pa.float64(),
        )

    return compare_trees(tree, other_tree)


def build_revision_report(versions: DataFrame) -> DataFrame:
    """Compare each ``text`` with its ``edited`` version and, as a baseline, with ``next_text``.

    Returns ``doc_id``, the text's ``n_chars``, ``edited_sha256``, both versions' fingerprints, and
    the `tree_similarity` scores ``near_edited`` and ``near_next``. Other columns are ignored.
    """
    trees = versions.select(
        "doc_id",
        F.length(sanitize_text()).cast("long").alias("n_chars"),
        sha2(sanitize_text("edited"), 256).alias("edited_sha256"),
        build_merkle_tree("text").alias("tree"),
        build_merkle_tree("edited").alias("edited_tree"),
        build_merkle_tree("next_text").alias("next_tree"),
    )
    return trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        col("tree.root").alias("fingerprint"),
        col("edited_tree.root").alias("edited_fingerprint"),
        tree_similarity("tree", "edited_tree").alias("near_edited"),
        tree_similarity("tree", "next_tree").alias("near_next"),
    )


def _build_tree(text: str) -> dict:
    sections: list[list[_Subtree]] = [[]]
    for line in _PARAGRAPH.findall(text):
        if _HEADING.match(line):
            sections.append([])
        paragraph = _build_branch(
            [_build_leaf(sentence) for sentence in _SENTENCE.findall(line)]
        )
        sections[-1].append(paragraph)
        digest, _, _ = paragraph[0]
        if digest[0] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append([])
    digests, lengths, node_counts = zip(
        *_build_branch([_build_branch(section) for section in sections if section])
    )
    return dict(
        root=digests[0].hex(),
        digests=b"".join(digests),
        lengths=lengths,
        nodes=node_counts,
    )


def _build_leaf(sentence: str) -> _Subtree:
    return [(_digest(b"\0" + sentence.encode()), len(sentence), 1)]


def _build_branch(children: list[_Subtree]) -> _Subtree:
    child_roots = [child[0] for child in children]
    descendants = [node for child in children for node in child]
    digest = _digest(b"\1" + b"".join([digest for digest, _, _ in child_roots]))
    return [
        (digest, sum([length for _, length, _ in child_roots]), 1 + len(descendants)),
        *descendants,
    ]


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=_DIGEST_BYTES).digest()


def _iter_tree_pairs(
    trees: pa.Array, other_trees: pa.Array
) -> Iterator[tuple[_Subtree, _Subtree] | None]:
    for tree, other_tree in zip(trees, other_trees):
        yield (
            (_unpack_tree(tree), _unpack_tree(other_tree))
            if tree.is_valid and other_tree.is_valid
            else None
        )


def _unpack_tree(tree: pa.StructScalar) -> _Subtree:
    packed = tree["digests"].as_py()
    digests = [
        packed[offset : offset + _DIGEST_BYTES]
        for offset in range(0, len(packed), _DIGEST_BYTES)
    ]
    lengths, node_counts = (
        tree[name].values.to_numpy().tolist() for name in ("lengths", "nodes")
    )
    return list(zip(digests, lengths, node_counts))


def _diff_trees(tree: _Subtree, other_tree: _Subtree) -> list[tuple[int, int]]:
    other_digests = {digest for digest, _, _ in other_tree}
    spans, node_index, position = [], 0, 0
    while node_index < len(tree):
        digest, length, node_count = tree[node_index]
        if digest not in other_digests and node_count > 1:
            node_index += 1
            continue
        if digest not in other_digests and length:
            start = spans.pop()[0] if spans and spans[-1][1] == position else position
            spans.append((start, position + length))
        node_index = node_index + node_count
        position = position + length
    return spans


def _compute_similarity(tree: _Subtree, other_tree: _Subtree) -> float:
    edited_length = sum(
        end - start
        for start, end in _diff_trees(tree, other_tree) + _diff_trees(other_tree, tree)
    )
    (_, length, _), (_, other_length, _) = tree[0], other_tree[0]
    return 1 - edited_length / max(length + other_length, 1)
