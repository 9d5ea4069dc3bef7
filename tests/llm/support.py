"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
import string

from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sample_corpus(scale):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def tokenizer_file(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def documents(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame from a list of texts or an ID-to-text mapping."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def random_words(count, seed, alphabet="abcdefghiklmnoprstuvé"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def alphanumeric_words(text):
    """Lowercase ASCII letters and return a regex match for each word."""
    lowercased = (text or "").translate(_LOWER_CASE)
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def blank_separated_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def uses_python_workers(plan):
    return bool(re.search("Python|Pandas|Arrow", plan))


def edge_case_documents(spark):
    """Create documents with nulls, duplicates, a very long text and operator column name collisions."""
    rows = [
        (1, "Some words under the MIT License, for a start.", "en", "a"),
        (1, "Some words under the MIT License, for a start.", "en", "a"),
        (1, "The same id, with another text.", "en", "a"),
        (2, None, None, None),
        (3, "", "de", "a"),
        (4, " \n\t", "de", None),
        (5, "📈\x00é", None, "b"),
        (6, "Ein langer Text. " * 30_000 + "x" * 20_000, "de", None),
        (None, "No id at all.", "en", "b"),
        (None, None, None, None),
    ]
    column_names = """
        row id path tokens epoch draw slice stratum rank start count total within fraction shard
        slot score toxic n_words n_hit notices spans item_ids contaminated lang_pred size digest
        word gram group component payload_digest record_id col _place a.b
    """
    colliding_cols = {name: lit(name) for name in column_names.split()}
    unorderable_cols = {"attributes": create_map(lit("key"), lit(1))}
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        colliding_cols | unorderable_cols
    )


def make_embeddings(spark, vectors, labels=None, entry="double"):
    """Create a ``(vec_id, embedding, label)`` DataFrame from a matrix or list. IDs start at 0."""
    vector_list = vectors.tolist() if hasattr(vectors, "tolist") else vectors
    labels = [0] * len(vector_list) if labels is None else map(int, labels)
    rows = list(zip(range(len(vector_list)), vector_list, labels))
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{entry}>, label int"
    )


def edge_case_embeddings(spark):
    """Create embeddings with invalid vectors, nulls, duplicates and operator column name collisions."""
    rows = [
        (0, [4.0, 0.0, 0.0], 1),
        (1, [4.0, 1.0, 0.0], 1),
        (1, [4.0, 1.0, 0.0], 1),
        (2, [3.0, 0.0, 4.0], 2),
        (2, [9.0, 0.0, 0.0], 2),
        (3, [0.0, 0.0, 0.0], 2),
        (4, [8.0, 0.0, 0.0], None),
        (5, None, 1),
        (6, [], 1),
        (7, [4.0, None, 0.0], 1),
        (8, [4.0, float("nan"), 0.0], 2),
        (9, [float("-inf"), 0.0, 0.0], 2),
        (10, [4.0, 0.0], 1),
        (11, [1.0] * 50_000, 2),
        (None, [4.0, 0.0, 0.0], 1),
        (None, None, None),
    ]
    column_names = """
        row pos col length pack other crowd ring size radius centre homes lane shelf band bands rank
        score node factor n component whitened deviation n_links component_id kept _place a.b
    """
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return df.withColumns({name: lit(name) for name in column_names.split()})
