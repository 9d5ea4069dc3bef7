"""End-to-end Jaccard self-join: similar document pairs and their connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64, zeroifnull

from estatebook.llm.jaccard import candidates
from estatebook.llm.jaccard.bounds import Threshold
from estatebook.llm.jaccard.candidates import PAIR_KEY
from estatebook.llm.jaccard.frequencies import build_ordered_sets
from estatebook.llm.jaccard.shingles import summarize_shingle_sets
from estatebook.llm.jaccard.verification import verify_pairs
from estatebook.llm.ordering import content_order
from estatebook.operators.graph import components
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key
from estatebook.sources.scratch import has_matching_row, materialize

# Use hub candidates while the fan-out of the full prefix join would exceed this limit.
_PAIRS_PER_POSTING = 2
_IS_LINKED = "similarity IS NOT NULL"


class JaccardJoin:
    """Jaccard similarity self-join over a corpus of ``(doc_id, text)`` documents.

    A document's shingle set is its distinct n-grams of ``width`` words, or a single shingle of all
    its words if it has fewer. Text is split on ASCII whitespace, with A-Z lowercased. Two documents
    are linked if the Jaccard similarity of their sets is at least ``similarity``.

    A row is never linked if its text is null or has no words, its id is null, or its id also occurs
    with a different set. Rows with the same id and set count as one document. Texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, similarity: float = 0.8, width: int = 5):
        self._threshold = Threshold.of(similarity)
        texts = docs.select(col("doc_id").cast("long"), "text")
        self._described = materialize(summarize_shingle_sets(texts, width))
        self._members = materialize(_with_representatives(self._described))
        representatives = self._members.filter("doc_id = representative")
        sets = build_ordered_sets(
            texts, self._described, representatives, width, self._threshold
        )
        self._sets = materialize(sets)

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the smallest id with the same set."""
        return self._members.select("doc_id", "representative")

    def links(self) -> DataFrame:
        """Return one ``(doc_id, other_id, similarity)`` row per linked pair of representatives.

        The output is quadratic in the size of a near-duplicate cluster. `groups` avoids this cost.
        """
        postings = candidates.build_prefix_postings(self._sets, self._threshold)
        pairs = candidates.generate_all_candidates(
            postings, self._sets, self._threshold
        )
        return self._verify(pairs).filter(_IS_LINKED)

    def link_counts(self) -> DataFrame:
        """Return each input row's ``doc_id`` and ``n_links``, the number of documents linked to it.

        This is as expensive as `links`. Documents with the same set are counted without pairing.
        """
        member_counts = (
            self.members().groupBy("representative").agg(count("*").alias("documents"))
        )
        directed_edges = self.links().selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id)"
        )
        neighbors = lookup(
            directed_edges.toDF("own", "representative"),
            member_counts,
            "representative",
        )
        partial_counts = neighbors.selectExpr(
            "own AS representative", "documents"
        ).union(member_counts.selectExpr("representative", "documents - 1"))
        totals = partial_counts.groupBy("representative").agg(
            F.sum("documents").alias("n_links")
        )
        doc_link_counts = lookup(self.members(), totals, "representative")
        rows = lookup(self._described.select("doc_id"), doc_link_counts, "doc_id")
        return rows.select("doc_id", zeroifnull("n_links").alias("n_links"))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id) per row."""
        groups = lookup(self._described, self.duplicates(), "doc_id")
        return groups.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        )

    def duplicates(self) -> DataFrame:
        """Return ``(doc_id, component_id)`` for documents whose component contains a smaller id."""
        members = self.members().withColumnRenamed("representative", "component")
        for mapping in self._merges():
            members = _merged(members, mapping)
        return materialize(
            members.filter("component != doc_id").toDF("doc_id", "component_id")
        )

    def _merges(self) -> list[DataFrame]:
        """Return ``(component, merged)`` mappings that, applied in order, give connected components.

        Pairs that are already connected need no verification, so large clusters are first connected
        through hubs, using one pair per member. All remaining cross-component candidates are then
        verified, so no connection is missed.
        """
        postings = materialize(
            candidates.build_prefix_postings(self._sets, self._threshold)
        )
        rejected_pairs, mappings = (
            postings.select("doc_id", "doc_id").toDF(*PAIR_KEY).limit(0),
            [],
        )

        def verify_and_merge(pairs: DataFrame) -> bool:
            nonlocal rejected_pairs
            verified = materialize(self._verify(pairs))
            rejected_pairs = rejected_pairs.union(
                verified.filter(f"NOT ({_IS_LINKED})").select(*PAIR_KEY)
            )
            if not has_matching_row(verified, _IS_LINKED):
                return False
            edges = (
                verified.filter(_IS_LINKED).select(*PAIR_KEY).toDF("source", "target")
            )
            for mapping in mappings:
                edges = materialize(
                    _merged(_merged(edges, mapping, "source"), mapping, "target")
                )
            mappings.append(components(edges).toDF("component", "merged"))
            return True

        while (fan_out := candidates.pairs_per_posting(postings)) > _PAIRS_PER_POSTING:
            if not verify_and_merge(
                candidates.generate_hub_candidates(
                    postings, self._threshold, rejected_pairs
                )
            ):
                break
            postings = materialize(_merged(postings, mappings[-1]))
        if fan_out:
            remaining_pairs = candidates.generate_all_candidates(
                postings, self._sets, self._threshold
            )
            verify_and_merge(
                lookup(remaining_pairs, rejected_pairs, PAIR_KEY, "left_anti")
            )
        return mappings

    def _verify(self, pairs: DataFrame) -> DataFrame:
        return verify_pairs(pairs, self._sets, self._threshold)


def drop_near_copies(
    docs: DataFrame, similarity: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each `JaccardJoin` component.

    All columns and unlinked rows are retained, but rows with the same id and text are deduplicated.
    """
    duplicate_ids = (
        JaccardJoin(docs, similarity, width)
        .duplicates()
        .select(col("doc_id").alias("id"))
    )
    rows = docs.select(col("doc_id").cast("long").alias("id"), struct("*").alias("row"))
    retained_rows = rows.join(duplicate_ids, "id", "left_anti")
    dedup_key = ["id", xxhash64("row.text")]
    return first_per_key(retained_rows, dedup_key, [content_order(rows, "row")]).select(
        "row.*"
    )


def _with_representatives(summaries: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, representative)`` for the documents eligible for linking."""
    doc_summaries = summaries.groupBy("doc_id").agg(
        F.max("size").alias("size"),
        F.min("digest").alias("digest"),
        F.max("digest").alias("last"),
    )
    valid_docs = doc_summaries.filter(
        "doc_id IS NOT NULL AND size > 0 AND digest = last"
    ).drop("last")
    representatives = valid_docs.groupBy("digest").agg(
        F.min("doc_id").alias("representative")
    )
    return lookup(valid_docs, representatives, "digest").drop("digest")


def _merged(df: DataFrame, mapping: DataFrame, column: str = "component") -> DataFrame:
    """Replace each component id in ``column`` with the id it was merged into, if any."""
    joined = lookup(df, mapping.toDF(column, "merged"), column)
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")
