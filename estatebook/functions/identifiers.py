"""Distinguish UUIDs from names and generate deterministic IDs for new objects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    to_json,
    try_element_at,
)

from estatebook.functions.text import replace_matches

ZERO_UUID = "00000000-0000-0000-0000-000000000000"

UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def is_uuid(text: Column) -> Column:
    """Check for exactly 32 hex digits, ignoring ``urn:``, ``uuid:``, outer braces and hyphens."""
    stripped = btrim(replace(replace(text, lit("urn:")), lit("uuid:")), lit("{}"))
    return text.isNotNull() & replace(stripped, lit("-")).rlike(r"\A[0-9a-fA-F]{32}\z")


def extract_uuids(text: Column) -> Column:
    """Extract all UUIDs in the standard hyphenated format, preserving their case."""
    return regexp_extract_all(text, lit(UUID), 0)


def replace_uuids(text: Column, id_map: Column) -> Column:
    """Replace the UUIDs found in ``id_map`` in a single pass. Map keys must be lowercase."""

    def get_new_id(uuid: Column) -> Column:
        return try_element_at(id_map, lower(uuid))

    return replace_matches(text, lit(UUID), get_new_id)


def derived_uuid(*parts: Column | str) -> Column:
    """Generate a deterministic, name-based UUID (version 8) from ``parts``.

    Task retries and reruns assign a new object the same ID, which keeps creation idempotent.
    """
    digest = sha2(to_json(array(*parts)), 256)
    return regexp_replace(
        digest, r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def is_derived_uuid(uuid: Column) -> Column:
    """Check whether the ID has the `derived_uuid` format. The service's random IDs never do."""
    return uuid.like("________-____-8___-a___-____________")
