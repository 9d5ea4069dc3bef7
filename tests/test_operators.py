"""Test the generic operators against brute-force results and check their handling of data skew."""

import itertools
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, lit, struct, when

from estatebook.operators import graph, layering, reach, runs
from estatebook.operators.chains import follow_chains
from estatebook.operators.graph import components
from estatebook.operators.joins import (
    lookup,
    filter_pairs_sharing_group,
    prefilter_by_keys,
    exclude_rows_with_words,
)
from estatebook.operators.layering import compute_layers
from estatebook.operators.nesting import to_json_fragments, flatten
from estatebook.operators.ranking import (
    as_of_join,
    first_per_key,
    with_row_number,
    top_per_group,
    with_previous,
)
from estatebook.operators.reach import summarize_reachability
from estatebook.operators.search import count_substrings, build_candidate_finder
from estatebook.sources import scratch
from estatebook.sources.scratch import materialize
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which have the hot key 0."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "id", "md5(string(id)) AS text"
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, skewed, as_if_large
):
    keys_df = skewed.filter("id % 7 = 0")
    filtered_df = prefilter_by_keys(skewed, keys_df.union(keys_df), ["key", "text"])
    ids = [row_id for (row_id,) in collect_sorted_rows(filtered_df, "id")]
    assert sorted(row_id for row_id in ids if row_id % 7 == 0) == list(
        range(0, 30_000, 7)
    )
    assert len(ids) < 30_000 / 7 + 10
    assert executed_plan(filtered_df).count("Exchange hashpartitioning") == 1
    assert prefilter_by_keys(skewed, keys_df.limit(0), "text").isEmpty()


def sorted_groups(df):
    groups = defaultdict(list)
    for key, text in sorted(df.select("key", "text").collect(), reverse=True):
        groups[key].append(text)
    return groups


def test_lookup_uses_skew_join_even_against_an_aggregate(
    skewed, as_if_large, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    counts_df = skewed.groupBy("key").count()

    def aggregate(joined_df):
        return joined_df.groupBy("key").agg(F.max("text"), F.sum("count"))

    join_df = aggregate(skewed.join(counts_df, "key", "left"))
    lookup_df = aggregate(lookup(skewed, counts_df, "key"))
    assert "skew=true" not in executed_plan(join_df)
    assert "skew=true" in executed_plan(lookup_df)
    assert collect_sorted_rows(lookup_df) == collect_sorted_rows(join_df)


def test_lookup_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, key string")
    lookup_df = spark.createDataFrame([("a", 10), (None, 20)], "key string, found int")
    assert collect_sorted_rows(lookup(df, lookup_df, "key")) == [
        (1, "a", 10),
        (2, None, None),
    ]


def test_ranking_reduces_rows_before_the_shuffle(skewed):
    for ranked_df in (
        first_per_key(skewed, ["key"], ["text"]),
        top_per_group(skewed, ["key"], ["text"], "place", 5),
    ):
        assert "Partial" in executed_plan(ranked_df).partition("Exchange")[2]


def test_row_numbers_are_consecutive_across_partitions(skewed, as_if_large):
    expected = [
        (key, text, row_number)
        for key, texts in sorted_groups(skewed).items()
        for row_number, text in enumerate(texts)
    ]
    result = with_row_number(
        skewed.drop("id"), ["key"], [desc("text")], "number", start=0
    )
    assert_same_rows(result.collect(), expected)


def test_top_per_group_supports_large_limits(skewed, as_if_large):
    result = top_per_group(skewed, ["key"], [desc("text")], "place", 5000).filter(
        "key = 0"
    )
    assert [row.text for row in result.sort("place").collect()] == sorted_groups(
        skewed
    )[0][:5000]


def test_previous_rows_are_found_across_partitions(skewed, as_if_large):
    groups = sorted_groups(skewed)
    expected = [
        (key, *pair) for key in groups for pair in itertools.pairwise(groups[key])
    ]
    result = with_previous(skewed, ["key"], ["text"], ["text"])
    assert_same_rows(result.select("key", "text", "previous.text").collect(), expected)


def test_excluded_words_apply_only_within_their_group(spark):
    rng = random.Random(0)

    def generate_words(count, min_length, max_length):
        words = (
            "".join(rng.choices("ab.é📈", k=rng.randint(min_length, max_length)))
            for _ in range(count)
        )
        return [(rng.randrange(4), word) for word in words] + [(0, None), (0, "")]

    texts = generate_words(300, 0, 9) + [(9, "ab")]
    excluded = generate_words(14, 2, 4)
    expected = [
        (group, text)
        for group, text in texts
        if not any(g == group and word and word in (text or "") for g, word in excluded)
    ]
    result = exclude_rows_with_words(
        spark.createDataFrame(texts, "team int, name string"),
        spark.createDataFrame(excluded, "team int, word string"),
        group="team",
        text="name",
    )
    assert len(expected) < len(texts)
    assert_same_rows(result.collect(), expected)


def test_keeps_only_pairs_that_share_a_group(spark):
    members = [("hub", group) for group in range(50)] + [
        ("a", 7),
        ("a", 8),
        ("b", 99),
        ("c", 99),
    ]
    pairs = [
        ("hub", "a"),
        ("a", "hub"),
        ("hub", "b"),
        ("b", "c"),
        ("a", "nobody"),
        ("a", None),
    ]
    result = filter_pairs_sharing_group(
        spark.createDataFrame(pairs, "one string, two string"),
        spark.createDataFrame(members, "member string, group int"),
    )
    assert collect_sorted_rows(result) == [("a", "hub"), ("b", "c"), ("hub", "a")]


def test_flatten_keeps_last_value_and_first_position_on_name_collision(spark, caplog):
    schema = "a_b int, c array<struct<d int>>, a struct<b int, `x.y` struct<z int>>, e struct<>"
    flattened_df = flatten(spark.createDataFrame([(1, [(3,)], (2, None), ())], schema))
    assert flattened_df.columns == ["a_b", "c", "a_x.y_z"]
    assert collect_sorted_rows(flattened_df) == [(2, ((3,),), None)]
    assert "clash on a_b" in caplog.text


def test_json_fragments_stay_small_and_form_complete_documents(spark, skewed):
    df = skewed.select("key", "id").union(spark.sql("SELECT -1, NULL"))
    document = expr("struct(key, '[' AS note, struct(array() AS ids) AS body)")
    entry = when(isnotnull("id"), struct("id"))
    fragments = [
        fragment
        for (fragment,) in to_json_fragments(df, "key", document, entry).collect()
    ]
    assert max(map(len, fragments)) < 100

    expected = {-1: []}
    for key, row_id in sorted(skewed.select("key", "id").collect()):
        expected.setdefault(key, []).append({"id": row_id})
    documents = [json.loads(line) for line in "".join(fragments).splitlines()]
    assert sorted((doc["key"], doc["body"]["ids"]) for doc in documents) == sorted(
        expected.items()
    )


def test_as_of_join_finds_latest_prior_event_across_partitions(skewed, as_if_large):
    event_condition = expr("id % 7 = 0 AND id NOT BETWEEN 3000 AND 27000")
    events_df = skewed.filter(event_condition)
    expected, latest_by_key = [], {}
    for key, row_id, text, is_event in sorted(
        skewed.select("*", event_condition).collect()
    ):
        if is_event:
            latest_by_key[key] = text
        else:
            expected.append((key, row_id, latest_by_key.get(key)))
    result = as_of_join(
        skewed.filter(~event_condition).drop("text"), events_df, ["key"], ["id"], "text"
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("shortest", [1, 7])
def test_substring_counts_match_brute_force(shortest, spark):
    rng = random.Random(shortest)
    alphabet = "aaaaaab]\\\n📈"

    def generate_text(length):
        return "".join(rng.choices(alphabet, k=length))

    patterns = {
        generate_text(rng.randint(shortest, shortest + 3)) for _ in range(60)
    } | {"a" * shortest}
    texts = [
        generate_text(rng.randrange(300)) + "c" * rng.randrange(2) for _ in range(60)
    ]
    patterns_df = spark.createDataFrame(
        [(pattern,) for pattern in patterns], "needle string"
    )
    texts_df = spark.createDataFrame(enumerate([*texts, None]), "id int, text string")
    counts_df = count_substrings(
        texts_df, ["id"], build_candidate_finder(patterns_df)(col("text"))
    )
    expected = [
        (n, pattern, text.count(pattern))
        for n, text in enumerate(texts)
        for pattern in patterns
    ]
    actual = counts_df.filter(col("piece").isin(patterns)).collect()
    assert_same_rows(actual, [row for row in expected if row[2]])


def test_patterns_with_varied_suffixes_yield_few_false_positives(spark):
    rng = random.Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    patterns = ["".join(rng.choices(alphabet, k=12)) for _ in range(1000)]
    text = "".join(rng.choices(alphabet, k=100_000)) + patterns[7]
    find_candidates = build_candidate_finder(
        spark.createDataFrame([(p,) for p in patterns], "needle string")
    )
    candidates = (
        count_substrings(spark.range(1), ["id"], find_candidates(lit(text)))
        .select("piece")
        .collect()
    )
    assert (patterns[7],) in candidates and len(candidates) < 5


@pytest.mark.parametrize(
    ("longest", "home", "rows_per_batch"),
    [
        (1, "0", 10_000),
        (300, "0", 10_000),
        (300, "0", 1),
        (9, "node", 10_000),
        (40, "node", 10_000),
    ],
)
def test_follow_chains_is_independent_of_block_partitioning(
    longest, home, rows_per_batch, spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    links = {node: node - 1 if node else None for node in range(longest)}
    links |= {-1: -1, -2: -3, -3: -4, -4: -2, -5: -3, -6: 9999, -7: -6}
    expected = [(node, 0, list(range(node + 1)), node + 1) for node in range(longest)]
    expected += [(node, None, None, None) for node in range(-5, 0)]
    expected += [(-6, -6, [-6], 1), (-7, -6, [-6, -7], 2)]
    nodes_df = spark.createDataFrame(links.items(), "node int, next int").selectExpr(
        "*", "node AS id", "node AS last", "node AS trail", f"{home} AS home"
    )
    result = follow_chains(nodes_df, "home").select("id", "last", "trail", "length")
    assert_same_rows(result.collect(), expected)


@pytest.fixture(scope="module")
def edge_list():
    """Return edges for a long path, a sparse random graph with cycles, and a high-degree node."""
    rng = random.Random(3)
    edges = set(itertools.pairwise(rng.sample(range(200, 300), 14)))
    edges |= {tuple(rng.sample(range(120), 2)) for _ in range(130)}
    edges |= {(node, 500) for node in range(0, 60, 4)} | {
        (500, node) for node in range(50, 70)
    }
    return sorted((f"n{source}", f"n{target}") for source, target in edges)


@pytest.fixture
def edges(spark, edge_list):
    return spark.createDataFrame(
        edge_list + edge_list[:9], "source string, target string"
    )


def distances(edge_list, origin):
    hops_by_node, frontier = {origin: 0}, {origin}
    for hops in itertools.count(1):
        frontier = {
            target for source, target in edge_list if source in frontier
        } - hops_by_node.keys()
        if not frontier:
            return hops_by_node
        hops_by_node |= dict.fromkeys(frontier, hops)


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, configure):
    """Run with one block, the default for small graphs, and with many to simulate a large graph."""
    if request.param == "many blocks":
        configure(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
            }
        )


def test_layers_are_longest_path_lengths_and_null_for_cycles(edges, edge_list, blocks):
    expected = dict.fromkeys(node for edge in edge_list for node in edge)
    for _, node in itertools.product(range(40), expected):
        upstream_layers = [
            expected[source] for source, target in edge_list if target == node
        ]
        if None not in upstream_layers:
            expected[node] = max(upstream_layers, default=-1) + 1
    assert {None, 13} <= set(expected.values())
    assert_same_rows(compute_layers(edges).collect(), expected.items())


def test_components_are_labeled_by_their_smallest_node(edges, edge_list):
    undirected_edges = edge_list + [edge[::-1] for edge in edge_list]
    component_by_node = {
        node: min(distances(undirected_edges, node)) for node, _ in undirected_edges
    }
    expected = [
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    ]
    assert_same_rows(components(edges).collect(), expected)


@pytest.mark.parametrize("crowd", [1, 12, 10**9], ids=["many hubs", "few", "none"])
def test_reachability_is_exact_for_any_hub_threshold(crowd, spark, edges, edge_list):
    labels = {f"n{n}": (n % 3 == 0, f"g{n % 40}") for n in range(300) if n % 11}
    expected = []
    for origin in {source for source, _ in edge_list}:
        hops = {node: d for node, d in distances(edge_list, origin).items() if d}
        reached_labels = [labels[node] for node in hops if node in labels]
        num_marked = sum(label[0] for label in reached_labels)
        num_groups = len({label[1] for label in reached_labels})
        expected.append((origin, len(hops), num_marked, num_groups, max(hops.values())))
    rows = [(node, *label) for node, label in labels.items()]
    labels_df = spark.createDataFrame(rows, "node string, marked boolean, group string")
    assert_same_rows(
        summarize_reachability(edges, labels_df, crowd).collect(), expected
    )


def test_reachability_does_not_enumerate_all_pairs_through_a_hub(spark):
    spokes_df = spark.range(30_000)
    edges_df = spokes_df.selectExpr(
        "stack(2, 'in' || id, 'hub', 'hub', 'out' || id) AS (source, target)"
    )
    labels_df = spokes_df.selectExpr(
        "'out' || id AS node", "true AS marked", "string(id % 7) AS group"
    )
    summary = summarize_reachability(edges_df, labels_df).drop("origin")
    assert collect_sorted_rows(summary.groupBy(*summary.columns).count()) == [
        (30_000, 30_000, 7, 1, 1),
        (30_001, 30_000, 7, 2, 30_000),
    ]


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each intermediate table that the graph operators materialize."""
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (graph, layering, reach, runs, scratch):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return row_counts


def test_reachability_scales_linearly_with_two_level_fan_in_and_fan_out(
    spark, stored_rows
):
    width = 60
    edges_df = (
        spark.range(width**2)
        .selectExpr(
            f"""stack(5, 'job' || id, 'store' || id % {width}, 'store' || id % {width}, 'centre',
            'store' || id % {width}, 'endpoint' || id % {width}, 'centre', 'model' || id % {width},
            'model' || id % {width}, 'report' || id) AS (source, target)"""
        )
        .distinct()
    )
    labels_df = edges_df.selectExpr(
        "target AS node", "target LIKE 'report%' AS marked", "'g' AS group"
    )
    summary = (
        summarize_reachability(edges_df, labels_df.distinct())
        .filter("origin LIKE 'job%'")
        .drop("origin")
    )
    assert collect_sorted_rows(summary.groupBy(*summary.columns).count()) == [
        (width**2 + width + 3, width**2, 1, 4, width**2)
    ]
    assert max(stored_rows) < 4 * edges_df.count()


def test_hub_descendants_are_materialized_once_for_all_upstream_nodes(
    spark, stored_rows
):
    num_chains, length, num_reports = 20, 12, 3000
    edges = [("hub", f"report {i}") for i in range(num_reports)]
    for chain in range(num_chains):
        edges += itertools.pairwise(
            [*(f"step {chain} {step}" for step in range(length)), "hub"]
        )
    edges_df = spark.createDataFrame(edges, "source string, target string")
    labels_df = edges_df.selectExpr(
        "target AS node", "false AS marked", "'g' AS group"
    ).distinct()
    summary = summarize_reachability(edges_df, labels_df).filter("origin LIKE 'step%'")
    expected = [
        (num_reports + hops, hops + 1) for hops in range(1, length + 1)
    ] * num_chains
    assert_same_rows(summary.select("nodes", "max_hops").collect(), expected)
    assert max(stored_rows) < 2 * len(edges)


@pytest.mark.parametrize("crowd", [1, 1000], ids=["hubs", "no hubs"])
def test_reachability_is_exact_for_chains_inside_and_outside_cycles(crowd, spark):
    rng, edges = random.Random(3), []
    endpoints = [(f"n{rng.randrange(30)}", f"n{rng.randrange(40)}") for _ in range(60)]
    endpoints += [("knot", "knot"), ("knot", "n1"), ("ring", "ring"), ("top", "bottom")]
    for path, (start, end) in enumerate(endpoints):
        length = (
            rng.choice([0, 1, 2, 3, 6]) if start.startswith("n") and start != end else 5
        )
        edges += itertools.pairwise(
            [start, *(f"p{path} {step}" for step in range(length)), end]
        )
    labels = {
        node: (
            rng.choice([True, False, None]),
            rng.choice([None, node, node[:2], "a", "b"]),
        )
        for node in sorted({node for edge in edges for node in edge})
        if rng.random() < 0.9
    }
    expected = []
    for origin in {source for source, _ in edges}:
        hops = {node: d for node, d in distances(edges, origin).items() if d}
        reached_labels = [labels[node] for node in hops if node in labels]
        num_marked = sum(bool(label[0]) for label in reached_labels)
        groups = {label[1] for label in reached_labels} - {None}
        expected.append(
            (origin, len(hops), num_marked, len(groups), max(hops.values()))
        )
    rows = [(node, *label) for node, label in labels.items()]
    labels_df = spark.createDataFrame(rows, "node string, marked boolean, group string")
    edges_df = spark.createDataFrame(edges, "source string, target string")
    assert_same_rows(
        summarize_reachability(edges_df, labels_df, crowd, depth=1).collect(), expected
    )


def test_reachability_does_not_enumerate_all_pairs_in_a_long_chain(spark, stored_rows):
    length = 3000
    edges_df = spark.range(length).selectExpr(
        "string(id + 1) AS source", "string(id) AS target"
    )
    labels_df = spark.range(length).selectExpr(
        "string(id) AS node", "id % 2 = 1 AS marked", "string(id % 2500) AS group"
    )
    expected = [(str(n), n, n // 2, min(n, 2500), n) for n in range(1, length + 1)]
    assert_same_rows(summarize_reachability(edges_df, labels_df).collect(), expected)
    assert max(stored_rows) <= (reach.DEFAULT_DEPTH + 1) * length


@pytest.mark.parametrize("crowd", [2, 1000], ids=["hubs", "no hubs"])
def test_reachability_is_exact_for_chains_with_side_branches(crowd, spark):
    rng, edges = random.Random(5), []
    endpoints = ["ab", "ac", "bd", "cd", "de", "df", "xy", "yx", "yz", "rr"]
    for path, (start, end) in enumerate(endpoints):
        chain = [f"p{path} {step}" for step in range(rng.randint(5, 12))]
        edges += itertools.pairwise([start, *chain, end])
        for branch, node in enumerate(rng.choices(chain, k=8)):
            edges += itertools.pairwise(
                [node, *(f"t{path} {branch} {n}" for n in range(branch % 5))]
            )
    labels = {node: (rng.random() < 0.5, f"g{rng.randrange(60)}") for _, node in edges}
    expected = []
    for origin in {source for source, _ in edges}:
        hops = {node: d for node, d in distances(edges, origin).items() if d}
        marked_flags, groups = zip(*map(labels.get, hops))
        expected.append(
            (origin, len(hops), sum(marked_flags), len(set(groups)), max(hops.values()))
        )
    rows = [(node, *label) for node, label in labels.items()]
    labels_df = spark.createDataFrame(rows, "node string, marked boolean, group string")
    edges_df = spark.createDataFrame(edges, "source string, target string")
    assert_same_rows(
        summarize_reachability(edges_df, labels_df, crowd, depth=4).collect(), expected
    )


def test_reachability_scales_linearly_on_branching_chains_and_cycles(
    spark, stored_rows
):
    length = 1500
    edges_df = spark.range(length).selectExpr(
        f"""stack(4, 'step ' || (id + 1), 'step ' || id, 'step ' || (id + 1), 'model ' || id,
            'model ' || id, 'report ' || id, 'ring ' || id, 'ring ' || (id + 1) % {length}
        ) AS (source, target)"""
    )
    labels_df = edges_df.selectExpr(
        "target AS node", "target LIKE 'report%' AS marked", "'g' AS group"
    )
    expected = [(f"step {n}", 3 * n, n, 1, n + 1) for n in range(1, length + 1)]
    expected += [(f"model {n}", 1, 1, 1, 1) for n in range(length)]
    expected += [(f"ring {n}", length - 1, 0, 1, length - 1) for n in range(length)]
    assert_same_rows(
        summarize_reachability(edges_df, labels_df, depth=4).collect(), expected
    )
    assert max(stored_rows) <= 6 * edges_df.count()


def test_edges_that_bypass_a_hub_reduce_max_hops(spark):
    edges = list(itertools.pairwise(["far", "plain", "hub", "a", "b", "c", "d"]))
    edges += [("one", "hub"), ("one", "d"), ("two", "hub"), ("two", "c"), ("two", "d")]
    edges += [("hub", f"leaf {i}") for i in range(3)]
    edges_df = spark.createDataFrame(edges, "source string, target string")
    labels_df = spark.createDataFrame([], "node string, marked boolean, group string")
    expected = {source: max(distances(edges, source).values()) for source, _ in edges}
    result = summarize_reachability(edges_df, labels_df, crowd=2).select(
        "origin", "max_hops"
    )
    assert [expected[origin] for origin in ("far", "plain", "one", "two")] == [
        6,
        5,
        4,
        3,
    ]
    assert_same_rows(result.collect(), expected.items())


@pytest.fixture
def passes(monkeypatch):
    """Record the number of paths processed in each pass of `compute_layers`."""
    path_counts = []
    original_pass = layering._judged_in_blocks

    def pass_spy(paths_df):
        path_counts.append(paths_df.count())
        return original_pass(paths_df)

    monkeypatch.setattr(layering, "_judged_in_blocks", pass_spy)
    return path_counts


def test_dense_layers_within_a_workspace_take_one_pass(spark, passes, as_if_large):
    links = itertools.product("abcde", range(200), range(6), range(6))
    edges = [
        (f"{workspace}{a} {n}", f"{workspace}{b} {n + 1}", workspace)
        for workspace, n, a, b in links
    ]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, workspace string"
    )
    actual = compute_layers(edges_df, home="workspace").collect()
    assert len(actual) == 5 * 201 * 6 and all(
        int(node[3:]) == layer for node, layer in actual
    )
    assert len(passes) == 1


def test_ladder_graph_spanning_blocks_converges_in_logarithmic_passes(
    spark, passes, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    links = itertools.product(range(300), range(2), range(2))
    edges = [
        (f"{layer} {source}", f"{layer + 1} {target}")
        for layer, source, target in links
    ]
    actual = compute_layers(
        spark.createDataFrame(edges, "source string, target string")
    ).collect()
    assert len(actual) == 602 and all(int(node[:-2]) == layer for node, layer in actual)
    assert 1 < len(passes) <= 10 and max(passes) <= 2 * len(edges)


@pytest.mark.parametrize("is_looped", [False, True])
def test_node_with_edges_in_multiple_blocks_gets_one_layer(is_looped, spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    edges = [(source, 500, "w") for source in range(160)] + [
        (0, 159, "w"),
        (500, 501, "w"),
    ]
    edges += [(500, 500, "w")] * is_looped
    edges_df = spark.createDataFrame(edges, "source int, target int, workspace string")
    expected = dict.fromkeys(range(159), 0) | {159: 1, 500: 2, 501: 3}
    expected |= dict.fromkeys([500, 501] * is_looped)
    assert_same_rows(
        compute_layers(edges_df, home="workspace").collect(), expected.items()
    )


@pytest.mark.parametrize("width", [1, 2], ids=["chain", "ladder"])
def test_deep_graph_converges_in_few_passes(width, spark, stored_rows):
    links = itertools.product(range(1000), range(width), range(width))
    edges = [
        (f"{layer} {source}", f"{layer + 1} {target}")
        for layer, source, target in links
    ]
    actual = compute_layers(
        spark.createDataFrame(edges, "source string, target string")
    ).collect()
    assert len(actual) == 1001 * width and all(
        int(node[:-2]) == layer for node, layer in actual
    )
    assert len(stored_rows) <= 2 * 12
