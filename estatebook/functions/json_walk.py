"""Decoding JSON of any depth inside a task.

Python's decoder calls itself for every level, and gives up after a few thousand. Such a text is
read again token by token, with the open containers on a stack, and gives the same values.
"""

import json
import re
import sys

from pyspark import cloudpickle

# Tasks carry this module with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_NEXT_TOKEN_PATTERN = re.compile(r"[ \t\n\r]*(.?)", re.DOTALL)


def decode(decoder: json.JSONDecoder, text: str) -> object:
    """The one value that the whole text is; a `ValueError` if it is malformed."""
    value, end = decode_at(decoder, text, _NEXT_TOKEN_PATTERN.match(text).start(1))
    _consume_token(text, end, "")
    return value


def decode_at(decoder: json.JSONDecoder, text: str, start: int) -> tuple[object, int]:
    """The value that starts at this position, and where it ends."""
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        return decode_iteratively(decoder, text, start)


def decode_iteratively(
    decoder: json.JSONDecoder, text: str, position: int
) -> tuple[object, int]:
    """`decode_at` without recursion. The decoder only ever sees strings, numbers and constants."""
    # Each open container's closing bracket, and its values so far; keys alternate with theirs.
    stack: list[tuple[str, list]] = []
    as_object = decoder.object_pairs_hook or dict
    while True:
        closing, contents = stack[-1] if stack else (None, [])
        awaits_value = closing == "}" and len(contents) % 2
        token = _NEXT_TOKEN_PATTERN.match(text, position)
        if token[1] == closing and not awaits_value:
            stack.pop()
            pairs = zip(contents[::2], contents[1::2])
            value = contents if closing == "]" else as_object(list(pairs))
            position = token.end()
        else:
            if contents:
                token = _NEXT_TOKEN_PATTERN.match(
                    text, _consume_token(text, position, ":" if awaits_value else ",")
                )
            if closing == "}" and not awaits_value:
                _consume_token(text, token.start(), '"')
            if token[1] in _CLOSING_BRACKETS:
                stack.append((_CLOSING_BRACKETS[token[1]], []))
                position = token.end()
                continue
            value, position = decoder.raw_decode(text, token.start(1))
        if not stack:
            return value, position
        stack[-1][1].append(value)


def _consume_token(text: str, position: int, expected: str) -> int:
    token = _NEXT_TOKEN_PATTERN.match(text, position)
    if token[1] != expected:
        raise ValueError(f"Expected {expected or 'the end'} at {token.start(1)}")
    return token.end()
