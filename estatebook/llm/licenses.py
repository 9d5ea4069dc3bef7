"""Licence notice detection using a positional index of rare words and native Spark expressions.

A template is the standard wording of a notice, with mandatory key phrases in braces. Each template
is indexed by an anchor: its mandatory word with the highest inverse document frequency (IDF). Only
anchor words are looked up when scanning a document. Each posting gives a candidate alignment, and
the template's other words are checked at their relative offsets.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_intersect,
    coalesce,
    explode,
    flatten,
    forall,
    from_json,
    get,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

from estatebook.functions.evaluation import let
from estatebook.llm.columns import with_struct_fields

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_INDEX_SCHEMA = """map<string, array<struct<
    template: int, label: string, key_offset: int,
    words: array<struct<word: string, offset: int, mandatory: boolean, weight: double>>>>>"""


class LicenseTemplate(NamedTuple):
    """A licence notice template. Words in braces are mandatory; the others raise the score."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the template into ``(word, mandatory)`` pairs."""
        parts = re.split(r"[{}]", self.wording.translate(_LOWER_CASE))
        words = [
            (word, part_index % 2 == 1)
            for part_index, part in enumerate(parts)
            for word in re.findall(_WORD_PATTERN, part)
        ]
        if not any(mandatory for _, mandatory in words):
            raise ValueError(
                f"The template {self.wording!r} has no key phrase in braces."
            )
        return words


# Templates that match any mention of a licence family.
FAMILIES = (
    LicenseTemplate("gpl", "licensed under the {GNU General Public License}"),
    LicenseTemplate("apache", "licensed under the {Apache License}"),
    LicenseTemplate("cc-by", "licensed under {CC BY}"),
    LicenseTemplate("mit", "released under the {MIT License}"),
)

# Templates for the standard notices of specific licences and versions.
NOTICES = (
    LicenseTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    LicenseTemplate("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd", "{Redistribution and use in source and binary forms}, with or without"
    ),
    LicenseTemplate("cc-by", "licensed under a {Creative Commons Attribution}"),
    LicenseTemplate("cc-by-nc", "licensed under {CC BY-NC}"),
    LicenseTemplate(
        "cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"
    ),
    LicenseTemplate("cc-by-nd", "licensed under {CC BY-ND}"),
    LicenseTemplate("cc-by-sa", "licensed under {CC BY-SA}"),
    LicenseTemplate(
        "cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    LicenseTemplate("gpl-2.0", "under the {GNU General Public License, version 2}"),
    LicenseTemplate("gpl-3.0", "under the {GNU General Public License, version 3}"),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            "{GNU General Public License} as published by the Free Software Foundation,"
            f" either {{version {version}}} of the License",
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify, and/or distribute this software} for any",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any {person obtaining}",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("mpl", "subject to the terms of the {Mozilla Public License}"),
    LicenseTemplate(
        "unlicense", "This is {free and unencumbered software} released into the public"
    ),
)

TEMPLATES = FAMILIES + NOTICES


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``notices``, with one notice per match of all a template's key phrases.

    Each notice has the ``template`` index, its ``label``, the zero-based ``word`` position of the
    first key phrase, and a ``score``: the fraction of the template's total IDF that matched.
    If ``idf`` (from `word_idf`) is omitted, it is computed over ``docs`` first. It affects only
    performance and scores, never which notices are found.

    Each row is scanned independently and in full, without a shuffle, so duplicate rows get the same
    result. Null and empty texts have no words or notices. Empty input produces empty output.
    """
    postings = _postings(templates, idf or word_idf(docs, templates))
    index = from_json(lit(json.dumps(postings)), _INDEX_SCHEMA)

    def scan(words: Column) -> Column:
        def match_notices_at(position: Column) -> Column:
            return transform(
                index[words[position]],
                lambda posting: _match_notice(words, position, posting),
            )

        anchor_positions = transform(
            words, lambda word, position: when(word.isin(*postings), position)
        )
        notices = array_compact(
            flatten(transform(array_compact(anchor_positions), match_notices_at))
        )
        return struct(
            size(words).cast("long").alias("n_words"), notices.alias("notices")
        )

    return with_struct_fields(docs, let(_words(), scan))


def word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the IDF of each template word over all documents."""
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    matched_words = array_intersect(_words(), lit(vocabulary).cast("array<string>"))
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    grouped = docs.select(
        explode(array_append(matched_words, "")).alias("word")
    ).groupBy("word")
    doc_frequencies = dict(grouped.count().collect())
    num_docs = doc_frequencies.get("", 0)
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_frequencies.get(word, 0)))
        for word in vocabulary
    }


def _words() -> Column:
    text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def _postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Index each template by its rarest mandatory word, with offsets relative to that word."""
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        words = template.words()
        key_positions = [
            position for position, (_, mandatory) in enumerate(words) if mandatory
        ]
        anchor = max(key_positions, key=lambda position: idf[words[position][0]])
        total_idf = sum(idf[word] for word, _ in words)
        expected = [
            dict(
                word=word,
                offset=position - anchor,
                mandatory=mandatory,
                weight=idf[word] / total_idf,
            )
            for position, (word, mandatory) in enumerate(words)
        ]
        postings[words[anchor][0]].append(
            dict(
                template=template_index,
                label=template.label,
                key_offset=key_positions[0] - anchor,
                words=expected,
            )
        )
    return postings


def _match_notice(words: Column, position: Column, posting: Column) -> Column:
    """Return the notice for a posting anchored at ``position``; null if a key phrase is missing."""

    def is_present(expected: Column) -> Column:
        return get(words, position + expected["offset"]).eqNullSafe(expected["word"])

    has_key_phrases = forall(
        posting["words"], lambda word: ~word["mandatory"] | is_present(word)
    )
    missing = F.filter(posting["words"], lambda word: ~is_present(word))
    notice = struct(
        posting["template"].alias("template"),
        posting["label"].alias("label"),
        (position + posting["key_offset"]).cast("long").alias("word"),
        aggregate(missing, lit(1.0), lambda score, word: score - word["weight"]).alias(
            "score"
        ),
    )
    return when(has_key_phrases, notice)
