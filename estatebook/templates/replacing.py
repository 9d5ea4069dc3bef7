"""Find and replace across all checkouts."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count, regexp_replace, when

from estatebook.definitions.checkouts import read_checkout_files
from estatebook.definitions.main_files import FILE_KEY
from estatebook.functions.encoding import lenient_utf8_text
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.tree import publish_tree


class Rule(NamedTuple):
    r"""A rule that replaces every match of ``find`` in files whose path matches ``path_pattern``.

    ``path_pattern`` can match anywhere in the path. Spark evaluates the patterns with Unicode
    character classes and ``\n`` as the only line terminator. The replacement uses Python's
    ``re.sub`` syntax: ``\1``, ``\g<1>`` and ``\g<name>`` are backreferences, and ``$`` is a
    literal character.
    """

    path_pattern: str
    find: str
    replacement: str


# Repoint checkouts from development servers and workspaces to production.
PRODUCTION_RULES = (
    Rule(
        r"\.(tmdl|pq|py|json)$", r"([a-z0-9]+)-dev\.db\.example", r"\1-prd.db.example"
    ),
    Rule(r"\.(tmdl|pq|py)$", r"-prd\.db\.example", "-prd.sql.example"),
    Rule(r"\.pbir$", "-DEV;", "-PRD;"),
)

_REPLACEMENT_TOKEN = re.compile(r"\\(\d\d?)|\\g<(\w+)>|\\([nrt\\])|(.)", re.DOTALL)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "\\": "\\"}


def apply_rules(files: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules to all files, adding per-rule match counts ``count_1``, ``count_2``, etc.

    Each rule runs on the previous rule's output. Files with no matches have ``changed`` set to
    false and keep their original bytes; in changed files, invalid UTF-8 bytes become U+FFFD.
    """
    files = files.withColumns(
        {"text": lenient_utf8_text(col("file_bytes")), "changed": lit(False)}
    )
    for rule_number, (path_pattern, find, replacement) in enumerate(rules, start=1):
        count_column = f"count_{rule_number}"
        pattern = lit(_to_spark_pattern(find))
        path_matches = col("file_path").rlike(_to_spark_pattern(path_pattern))
        new_text = regexp_replace("text", pattern, _to_spark_replacement(replacement))
        has_matches = col(count_column) > 0
        files = files.withColumn(
            count_column, when(path_matches, regexp_count("text", pattern)).otherwise(0)
        )
        files = files.withColumns(
            {
                "text": when(has_matches, new_text).otherwise(col("text")),
                "changed": col("changed") | has_matches,
            }
        )
    content = when(col("changed"), col("text").cast("binary")).otherwise(
        col("file_bytes")
    )
    return files.withColumn("file_bytes", content).drop("text")


def _to_spark_pattern(pattern: str) -> str:
    return "(?dU)" + pattern.replace("(?P<", "(?<")


def _to_spark_replacement(replacement: str) -> str:
    def translate(token: re.Match) -> str:
        group_number, group_name, escape, character = token.groups()
        group = group_number or group_name
        if group is None:
            return "\\" + (character or _ESCAPES[escape])
        return f"${group}" if group.isdigit() else f"${{{group}}}"

    return _REPLACEMENT_TOKEN.sub(translate, replacement)


def find_and_replace(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    rules: Sequence[Rule] = PRODUCTION_RULES,
    tree: str | None = None,
) -> DataFrame:
    """Rewrite files across all checkouts with an ordered list of path-filtered replacements.

    Publishes all files to ``rewritten_checkout`` and returns those with at least one replacement.
    If ``tree`` is set, the rewritten checkouts are also written there as individual files.
    """
    rewritten = apply_rules(read_checkout_files(Estate(spark, source), checkout), rules)
    out = Output(spark, output)
    published = out.publish("rewritten_checkout", rewritten)
    if tree is not None:
        publish_tree(out, "rewritten_checkout", published, tree)
    count_columns = [name for name in published.columns if name.startswith("count_")]
    new_text = col("file_bytes").cast("string").alias("new_text")
    return published.filter("changed").select(*FILE_KEY, *count_columns, new_text)
