"""Flatten JSON response bodies with an unknown schema on the executors.

Spark's JSON functions require a schema, and its variant type does not preserve key order or number
formatting. Flattened cells need both, so each body is traversed in Python. The traversal uses
explicit stacks instead of recursion to support any nesting depth.
"""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

from estatebook.functions.json_walk import decode

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = pa.schema(
    {
        "record_no": pa.int32(),
        "place": pa.int32(),
        "column_name": pa.string(),
        "value_type": pa.string(),
        "value_text": pa.string(),
        "problem": pa.string(),
    }
)

_CELLS_PER_BATCH = 50_000

# The decoder returns objects as tuples of key-value pairs and numbers as their original bytes.
_VALUE_TYPES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}
_JSON_LITERALS = {True: "true", False: "false", None: "null"}


def explode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``body`` column with the `CELL_SCHEMA` columns, producing one row per cell."""
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_constant,
    )
    for batch in batches:
        responses = batch.drop_columns("body")
        row_indices = []
        cells = []
        for row_index, body in enumerate(batch["body"].to_pylist()):
            cells += _flatten_body(decoder, body)
            row_indices += [row_index] * (len(cells) - len(row_indices))
            if cells and (
                len(cells) >= _CELLS_PER_BATCH or row_index == batch.num_rows - 1
            ):
                yield _build_cell_batch(responses.take(row_indices), cells)
                row_indices, cells = [], []


def _flatten_body(decoder: json.JSONDecoder, body: str) -> Iterator[tuple]:
    try:
        document = decode(decoder, body)
    except ValueError:
        return
    if type(document) is not tuple:
        return
    records = dict(document).get("value")
    for record_no, record in enumerate(
        records if type(records) is list else [document]
    ):
        if type(record) is not tuple:
            yield record_no, None, None, *_to_typed_value(record), "not_an_object"
            continue
        leaves, overwritten = {}, []
        for name, value in _iter_leaves(record):
            if name in leaves:
                overwritten.append((name, leaves[name]))
            leaves[name] = value
        for position, (name, value) in enumerate(leaves.items()):
            yield record_no, position, name, *_to_typed_value(value), None
        for name, value in overwritten:
            yield record_no, None, name, *_to_typed_value(value), "name_clash"


def _iter_leaves(record: tuple) -> Iterator[tuple[str, object]]:
    """Yield the ``_``-joined key path and value of each non-object field, in document order."""
    keys, stack = [], [iter(record)]
    while stack:
        for key, value in stack[-1]:
            if type(value) is tuple:
                keys.append(key)
                stack.append(iter(value))
                break
            yield "_".join([*keys, key]) if keys else key, value
        else:
            del stack[-1], keys[-1:]


def _to_typed_value(value: object) -> tuple[str, str | None]:
    value_type = _VALUE_TYPES[type(value)]
    return value_type, (
        value if value_type in ("string", "null") else _to_compact_json(value)
    )


def _to_compact_json(value: object) -> str:
    """Serialize a value to JSON without whitespace. Delimiters are pushed on the stack as bytes."""
    chunks, stack = [], [value]
    while stack:
        value = stack.pop()
        if type(value) is list:
            tokens = [token for element in value for token in (b",", element)]
            stack += [b"]", *tokens[:0:-1], b"["]
        elif type(value) is tuple:
            tokens = [
                token for key, child in value for token in (b",", key, b":", child)
            ]
            stack += [b"}", *tokens[:0:-1], b"{"]
        elif type(value) is str:
            chunks.append(json.encoder.encode_basestring(value))
        else:
            chunks.append(
                value.decode() if type(value) is bytes else _JSON_LITERALS[value]
            )
    return "".join(chunks)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _build_cell_batch(responses: pa.RecordBatch, cells: list[tuple]) -> pa.RecordBatch:
    for field, values in zip(CELL_SCHEMA, zip(*cells)):
        try:
            column = pa.array(values, field.type)
        except UnicodeEncodeError:
            # A JSON escape can decode to a lone surrogate, which cannot be encoded as UTF-8.
            encoded = [text and text.encode(errors="replace") for text in values]
            column = pa.array(encoded, field.type)
        responses = responses.append_column(field, column)
    return responses
