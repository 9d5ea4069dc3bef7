"""Replace values in JSON text while preserving all other characters.

Spark can only parse and reserialize a document, which sorts its keys and reformats its numbers.
Version-controlled files need minimal diffs, so this step runs in a Python UDF.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from estatebook.functions.json_walk import decode_at

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")


def make_edit(path: Column, value_json: Column) -> Column:
    """Build an edit from a path of object keys and array indices, and the replacement JSON."""
    return struct(path.alias("path"), value_json.alias("value_json"))


def apply_edits(text: Column, edits: Column) -> Column:
    """Apply an array of `make_edit` structs to well-formed JSON, ignoring nonexistent paths."""
    # Mark the UDF nondeterministic so the optimizer does not inline it into dependent expressions.
    return arrow_udf(_edit_batch, "string").asNondeterministic()(text, edits)


def _edit_batch(texts: pa.Array, edits: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    # Converting nested lists to Python is several times faster via NumPy.
    rows = zip(texts.to_pylist(), edits.to_numpy(zero_copy_only=False))
    edited = [
        (
            _edit_document(decoder, text, row_edits)
            if text and row_edits is not None and len(row_edits)
            else text
        )
        for text, row_edits in rows
    ]
    return pa.array(edited, pa.string())


def _edit_document(decoder: json.JSONDecoder, text: str, edits: Iterable[dict]) -> str:
    edit_tree: dict = {}
    for edit in edits:
        *parents, leaf = edit["path"]
        node = edit_tree
        for key in parents:
            node = node.setdefault(key, {})
        node[leaf] = edit["value_json"]

    parts, last_end = [], 0
    for start, end, replacement in _iter_replacement_spans(
        decoder, text, _find_next_token(text, 0), edit_tree
    ):
        parts += [text[last_end:start], replacement]
        last_end = end
    return "".join(parts) + text[last_end:]


def _iter_replacement_spans(
    decoder: json.JSONDecoder, text: str, start: int, edit_node: dict | str | None
) -> Iterator[tuple[int, int, str]]:
    """Yield the spans to replace within the value at ``start``, and return its end offset."""
    if not isinstance(edit_node, dict) or text[start] not in "{[":
        _, end = decode_at(decoder, text, start)
        if isinstance(edit_node, str):
            yield start, end, edit_node
        return end

    position = _find_next_token(text, start + 1)
    index = 0
    while text[position] not in "}]":
        key, index = str(index), index + 1
        if text[start] == "{":
            key, position = decoder.raw_decode(text, position)
        end = yield from _iter_replacement_spans(
            decoder, text, _find_next_token(text, position), edit_node.get(key)
        )
        position = _find_next_token(text, end)
    return position + 1


def _find_next_token(text: str, position: int) -> int:
    return _TOKEN_SEPARATOR_PATTERN.match(text, position).end()
