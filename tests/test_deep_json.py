"""Tests for deeply nested JSON. All documents, valid and malformed, are synthetic."""

import json as plain_json
import random

import pytest
from pyspark.sql.functions import col, lit

from estatebook import api, plans, streaming, templates
from estatebook.functions import json, json_levels, json_walk
from tests.support import api_call, flagged, repo_file, collect_sorted_rows


def nested_json(levels, inner_json="0"):
    return '[{"k":' * (levels // 2) + inner_json + "}]" * (levels // 2)


def random_json_value(rng, depth=0):
    if depth > 3 or rng.random() < 0.3:
        return rng.choice([0, -1.5, True, None, "", 'a]"{\\', "é📈"])
    values = [random_json_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return values if rng.random() < 0.5 else dict(zip(["x", "}", '"'], values))


def corrupt_text(rng, text):
    pos = rng.randrange(len(text))
    return (
        text[:pos] + rng.choice(["", *'[]{},:"\\ 1']) + text[pos + rng.randrange(2) :]
    )


def is_well_formed(decode, text):
    try:
        return decode(text) or True
    except ValueError:
        return False


def test_iterative_decoder_matches_standard_decoder():
    rng = random.Random(0)
    decoder = plain_json.JSONDecoder(object_pairs_hook=tuple)
    for _ in range(5000):
        valid_json = plain_json.dumps(
            [random_json_value(rng)], indent=rng.choice([None, 1])
        )
        for text in (valid_json, corrupt_text(rng, valid_json).lstrip()):
            actual = is_well_formed(
                lambda text: json_walk.decode_iteratively(decoder, text, 0), text
            )
            assert actual == is_well_formed(decoder.raw_decode, text)


def test_detects_syntax_errors_at_any_nesting_depth(spark):
    rng, texts = random.Random(0), []
    for _ in range(400):
        inner_json = plain_json.dumps(
            [random_json_value(rng), "DEEP", random_json_value(rng)]
        )
        inner_json = rng.choice([inner_json, corrupt_text(rng, inner_json)]).replace(
            '"DEEP"', nested_json(1000)
        )
        outer_levels = rng.choice([0, 94, 96, 98, 196, 1200])
        texts.append(f'{{"n": {nested_json(outer_levels, inner_json)}, "a": "b"}}')
    valid_json = f'{{"a": "b", "n": {nested_json(20_000)}}}'
    texts += [
        valid_json,
        valid_json[:-1],
        valid_json + "]",
        valid_json + ",0",
        valid_json.replace("0}]", "0]}"),
    ]

    def decode(text):
        return json_walk.decode(plain_json.JSONDecoder(), text)

    expected = ["b" if is_well_formed(decode, text) else None for text in texts]
    df = spark.createDataFrame(enumerate(texts), "number int, text string")
    actual = df.select(
        "number", json.get_string(json.parse(col("text")), "$.a")
    ).collect()
    assert [value for _, value in sorted(actual)] == expected and expected.count(
        None
    ) > 80


def deep_pages():
    def make_page_body(extra, token=""):
        return f'{{"value": [{{"id": "i", "extra": {extra}}}], "continuationToken": "{token}"}}'

    return [
        api_call("items", "deep", 0, make_page_body(nested_json(20_000), "t")),
        api_call("items", "deep", 1, make_page_body(0)),
        api_call("items", "broken", 0, make_page_body(0, "t")),
        api_call("items", "broken", 1, make_page_body(nested_json(1500, "oops"))),
        api_call("items", "plain", 0, make_page_body(0)),
    ]


def test_ingests_deeply_nested_pages_and_quarantines_malformed_ones(
    spark, landing, output
):
    landing.add("api_responses", deep_pages())
    outcomes = collect_sorted_rows(
        api.listing_completeness(spark, landing.root), "request_id", "outcome"
    )
    assert outcomes == [
        ("broken", "partial"),
        ("deep", "complete"),
        ("plain", "complete"),
    ]
    assert (
        collect_sorted_rows(
            api.item_listing_ingest(spark, landing.root, output), "item_id"
        )
        == [("i",)] * 4
    )
    bad_pages = collect_sorted_rows(
        flagged(spark, output, "item_entries"), "request_id", "problem"
    )
    assert bad_pages == [("broken", "malformed_body")]


def test_stream_handles_deeply_nested_pages(spark, landing):
    landing.add("api_responses", deep_pages()[::3])
    landing.add("api_responses", deep_pages())
    entries_df = streaming.stream_item_listings(spark, landing.root, files_per_batch=1)
    expected = [("broken", 0), ("deep", 0), ("deep", 1), ("plain", 0)]
    assert collect_sorted_rows(entries_df, "request_id", "list_pos") == expected


def test_deeply_nested_roles_file_is_used_only_if_well_formed(spark, landing):
    for workspace_id, inner_json in (("whole", "0"), ("broken", "0,")):
        text = f'[{{"user_uuid": "p", "note": {nested_json(2000, inner_json)}}}]'
        landing.add(
            "support_files", [repo_file("connections_roles.json", text, workspace_id)]
        )
    assert collect_sorted_rows(
        plans.connection_role_sync(spark, landing.root), "workspace_id"
    ) == [("whole",)]


@pytest.mark.parametrize("levels", [1500, 20_000])
def test_flattens_deeply_nested_response_bodies(levels, spark, landing):
    inner_json = '{"o": ' * levels + '{"x": 1.50, "y": {}}' + "}" * levels
    body = f'{{"o": {inner_json}, "list": {nested_json(levels, " [ true ] ")}, "last": null}}'
    texts = [body, body.replace("1.50", "1.")]
    landing.add(
        "api_responses", [api_call("any", "r", n, text) for n, text in enumerate(texts)]
    )
    cells_df = api.flatten_responses(spark, landing.root)
    assert collect_sorted_rows(cells_df, "call_no", "column_name", "value_text") == [
        (0, "last", None),
        (0, "list", nested_json(levels, "[true]")),
        (0, "o_" * (levels + 1) + "x", "1.50"),
    ]
    assert api.dataset_columns(spark, landing.root).count() == 3


def test_replace_member_preserves_surrounding_text(spark):
    templates_with_old_values = {
        '{"m":%s}': "1",
        '\r\n { "é📈" : [ {"m": 1} ] ,\t"m"  : %s , "z": "\\"m\\": {"}\n': '{"a": ["}", {}]}',
        '{"m": {"first": 1}, "x": {"m": 2}, "\\u006d": %s}': '"a, \\"b\\"}"',
        f'{{"deep": {nested_json(3000)}, "m": %s, "n": -0.0E+00}}': nested_json(3000),
    }
    texts = [text % old for text, old in templates_with_old_values.items()]
    unchanged_texts = ["{}", '{"M": 1, "x": {"m": 2}}', None]
    df = spark.createDataFrame(
        enumerate(texts + unchanged_texts), "number int, text string"
    )
    result_df = df.select(
        "number", json_levels.replace_member(col("text"), "m", lit('"$1"'))
    )
    expected = [text % '"$1"' for text in templates_with_old_values] + unchanged_texts
    assert [text for _, text in sorted(result_df.collect())] == expected


def test_report_rebinding_preserves_formatting_and_large_numbers(spark, landing):
    report_template = f'{{\r\n\t"z": 1e400, "datasetReference" : %s,\r\n\t"a": [{"1234567" * 7}, 1.10] }}\n'
    by_connection = '{"byConnection": {"connectionString": "initial catalog=M;"}}'
    files = {
        "R.Report/definition.pbir": report_template % by_connection,
        "m/M.SemanticModel/x": "",
    }
    landing.add(
        "repo_files", [repo_file(f"src/{path}", text) for path, text in files.items()]
    )
    rebound_df = templates.rebind_reports_by_path(spark, landing.root)
    assert (
        rebound_df.first().new_text
        == report_template % '{"byPath":{"path":"../m/M.SemanticModel"}}'
    )


def test_templatizes_deeply_nested_definition_in_place(spark, landing):
    source = {"source": {"datasetSettings": {"typeProperties": {"database": "%s"}}}}
    step = {"name": "S", "deep": "DEEP", "typeProperties": source}
    activities = [{"name": "A", "typeProperties": {"activities": [step]}}]
    text = plain_json.dumps({"properties": {"activities": activities}})
    text = text.replace('"DEEP"', nested_json(20_000))
    landing.add(
        "repo_files",
        [repo_file("src/P.DataPipeline/pipeline-content.json", text % "db")],
    )
    templated_df = templates.copy_activity_to_placeholders(spark, landing.root)
    assert collect_sorted_rows(templated_df, "new_text") == [
        (text % "#{A_S_source_database}#",)
    ]
