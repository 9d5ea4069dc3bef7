"""Unit tests for column expressions. Malformed inputs are synthetic."""

import base64
import fnmatch
import itertools
import json as plain_json
import posixpath
import uuid

import pytest
from pyspark.sql.functions import array, col, concat, lit, regexp_replace, when

from estatebook.functions import encoding, identifiers, json, paths, text
from estatebook.functions.json_edit import make_edit, apply_edits

UUID = "123e4567-e89b-12d3-a456-426614174000"


@pytest.fixture
def evaluate(spark):
    def collect_results(function, inputs, schema="value string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = spark.createDataFrame(rows, schema).coalesce(1)
        return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]

    return collect_results


@pytest.fixture
def check(evaluate):
    def assert_cases(function, cases, schema="value string"):
        assert dict(zip(cases, evaluate(function, cases, schema))) == cases

    return assert_cases


def test_is_uuid_accepts_only_supported_formats(check):
    valid = [
        UUID,
        UUID.upper(),
        UUID.replace("-", ""),
        f"{{{UUID}}}",
        f"urn:uuid:{UUID}",
    ]
    invalid = [
        None,
        "",
        "abc",
        UUID[:-1],
        UUID + "0",
        UUID + "\n",
        f" {UUID}",
        f"URN:UUID:{UUID}",
    ]
    check(
        identifiers.is_uuid, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_derived_uuid_is_deterministic_and_respects_part_boundaries(evaluate):
    parts = [("ab", "c"), ("ab", "c"), ("a", "bc")]
    first_id, repeat_id, other_id = evaluate(
        identifiers.derived_uuid, parts, "a string, b string"
    )
    assert first_id == repeat_id != other_id
    assert uuid.UUID(first_id).version == 8


def test_is_safe_rejects_path_traversal_and_empty_segments(check):
    safe = ["a", "a/b", ".platform", "a..b", "a/.../b", "..a", "a/..\n"]
    unsafe = [None, "", "/a", "a/", "a//b", "..", "../a", "a/../b", "a/.."]
    check(paths.is_safe, dict.fromkeys(safe, True) | dict.fromkeys(unsafe, False))


def test_ancestors_and_parent(check):
    check(
        paths.ancestors,
        {"a": [], "a/b/c": ["a", "a/b"], "é/📈/": ["é", "é/📈"], None: None},
    )
    check(paths.parent, {"a": "", "a/b/c": "a/b", "é/📈": "é"})


def test_relative_paths_match_posixpath_relpath(evaluate):
    pairs = list(
        itertools.product(["a", "a/b", "a/b/c", "x/b", "a/x/c", "ab"], repeat=2)
    )
    expected = [posixpath.relpath(target, origin) for origin, target in pairs]
    assert evaluate(paths.relative, pairs, "origin string, target string") == expected


@pytest.mark.parametrize(
    "pattern",
    [
        "*/.pbi/cache.abf",
        "*.t?t",
        "[a-c]*",
        "[!a]*",
        "a+(b)",
        "[]]",
        "[",
        "[^a]",
        "é *",
    ],
)
def test_glob_matching_agrees_with_fnmatch(pattern, check):
    names = [
        ".pbi/cache.abf",
        "x/y/.pbi/cache.abf",
        "a/b.txt",
        "d.tt",
        "a+(b)",
        "]",
        "[",
        "^",
        "é \n",
    ]
    expected = {name: fnmatch.fnmatchcase(name, pattern) for name in names}
    check(lambda path: paths.matches_glob(path, pattern), expected)


def test_only_padded_standard_base64_is_accepted(check):
    invalid = [
        None,
        "Q",
        "QQ",
        "QQ=",
        "Q===",
        "QQ=\n",
        "Q Q=",
        "QQ==QQ==",
        "-_-_",
        "éé",
    ]
    cases = dict.fromkeys(["", "QQ==", "QUI=", "+/+/"], True) | dict.fromkeys(
        invalid, False
    )
    check(encoding.is_base64, cases)


def test_base64_has_no_line_breaks(check):
    contents = [b"", bytes(range(256))]
    check(
        encoding.to_base64,
        {c: base64.b64encode(c).decode() for c in contents},
        "value binary",
    )


def test_utf8_decoding_matches_python(check):
    invalid = [b"\xff", b"a\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf0\x9f\x98b"]
    check(
        encoding.utf8_text,
        dict.fromkeys(invalid) | {"é📈".encode(): "é📈"},
        "value binary",
    )
    check(
        encoding.lenient_utf8_text,
        {b: b.decode(errors="replace") for b in invalid},
        "value binary",
    )


def test_escaped_patterns_and_replacements_are_treated_as_literals(check):
    def replace_with_itself(value):
        prefixed = concat(lit("<ab"), value)
        return regexp_replace(
            prefixed, text.escape_pattern(value), text.escape_replacement(value)
        )

    check(
        replace_with_itself,
        {value: f"<ab{value}" for value in ["a.", "$1", "\\", r"\E.\Q", "(", r"\\E"]},
    )


def test_parse_object_accepts_only_well_formed_json_objects(check):
    malformed = [
        None,
        "",
        '{"a":"b"} x',
        '{"a":"b"}}',
        '{"a":"b"},{}',
        '{"a":"b"}]',
        "{'a':'b'}",
    ]
    malformed += [
        '{"a":"b",}',
        '{"a":"b","c":NaN}',
        '{"a":"b","c":01}',
        '{"a":"b\tc"}',
        '["b"]',
    ]
    cases = dict.fromkeys(malformed) | {
        ' {"a":"b"}\n': "b",
        '{"a":"first","a":"last"}': "last",
    }
    check(lambda value: json.get_string(json.parse_object(value), "$.a"), cases)


@pytest.mark.parametrize(
    "member",
    [f'"n":{"9" * 1200}', f'"n":-{"1" * 600}.{"2" * 600}e3', f'"{"k" * 60_000}":1'],
    ids=["integer", "fraction", "key"],
)
def test_oversized_numbers_and_keys_raise_unless_json_is_malformed(member, evaluate):
    def extract_field(value):
        return json.get_string(json.parse(value), "$.a")

    valid = rf'{{"a":"b\"é\n",{member}}}'
    mutations = [
        (r"\n", r"\q"),
        (r"\n", "\t"),
        (",", ""),
        ("}", ",}"),
        ("}", "}]"),
        ("}", "} x"),
    ]
    mutations += [
        ('"a":', f'"z":{value},"a":') for value in ("000001", "NaN", "'z'", "+1", "1.")
    ]
    malformed = [
        valid[:-1],
        valid + ",0]",
        *(valid.replace(*mutation) for mutation in mutations),
    ]
    assert evaluate(extract_field, malformed) == [None] * len(malformed)
    with pytest.raises(Exception, match="too large for Spark"):
        evaluate(extract_field, [valid])


def test_deeply_nested_json_is_not_treated_as_malformed(evaluate):
    def extract_field(value):
        return json.get_string(json.parse(value), "$.a")

    def make_nested_json(depth):
        return '{"a":"b","n":' + "[" * (depth - 1) + "]" * (depth - 1) + "}"

    brackets_in_a_string = '{"a":"' + "[" * 2000 + "]" * 2000 + '",}'
    documents = [
        make_nested_json(999),
        make_nested_json(3000)[:-1],
        brackets_in_a_string,
    ]
    assert evaluate(extract_field, documents) == ["b", None, None]
    assert (
        evaluate(
            extract_field, [make_nested_json(depth) for depth in (1000, 1001, 3000)]
        )
        == ["b"] * 3
    )


def test_json_getters_return_null_on_type_mismatch(check):
    mismatches = dict.fromkeys(["null", "true", "[1]", "{}", "1.5"])
    check(
        lambda v: json.get_string(json.parse(v), "$"),
        mismatches | {'"5"': "5", "5": None},
    )
    integer_cases = {'"5"': None, "-5": -5, "4294967296": None}
    check(lambda v: json.get_integer(json.parse(v), "$"), mismatches | integer_cases)


def test_compact_preserves_key_order_and_number_formatting(check):
    escaped = plain_json.dumps({"é": '📈 "a"\\\n'}, indent=2)
    cases = {
        '{ "z" : 1.50,\r\n\t"a": [1E3, -0, " a b "] }': '{"z":1.50,"a":[1E3,-0," a b "]}',
        escaped: r'{"é":"📈 \"a\"\\\n"}',
        r'["a\/b"]': '["a/b"]',
        '["' + r"a\n" * 200_000 + '" ]': '["' + r"a\n" * 200_000 + '"]',
    }
    check(json.compact, cases)


def test_standardize_converts_lenient_json_to_strict_json(check):
    def standardize_and_compact(value):
        standardized = json.standardize(value)
        return when(json.parse(standardized).isNotNull(), json.compact(standardized))

    cases = {
        "\N{BYTE ORDER MARK}// it's\n{a/* : */: 1.50, $é_1 : [true, null,], }": (
            '{"a":1.50,"$é_1":[true,null]}'
        ),
        r"""{'a': 'it\'s "b" \\', "c": "d\'e", '': ''}""": (
            r"""{"a":"it's \"b\" \\","c":"d'e","":""}"""
        ),
        '{"url": "http://x/*y*/", "b": "c: ,]", \'d\': \'// e\'}': (
            '{"url":"http://x/*y*/","b":"c: ,]","d":"// e"}'
        ),
        "[1, /* last */ ]": "[1]",
    }
    malformed = [
        "[,]",
        "[1,,]",
        "{a: b}",
        "{'a: 1}",
        "[1/**/2]",
        "{} /* open",
        '{"a": 1} \'',
    ]
    check(standardize_and_compact, cases | dict.fromkeys(malformed))


def test_apply_edits_changes_only_targeted_values(check):
    edits = array(
        make_edit(lit(["a", "1", "b"]), lit('"new"')),
        make_edit(lit(["é"]), lit('{"x":1}')),
    )
    escaped_key = plain_json.dumps("é")
    cases = {
        ' {"z": 1.50,\n "a": [{"b": 1}, {"c": "}", "b" : [1, {}]}]}\n': (
            ' {"z": 1.50,\n "a": [{"b": 1}, {"c": "}", "b" : "new"}]}\n'
        ),
        f'{{{escaped_key}: null, "a": []}}': f'{{{escaped_key}: {{"x":1}}, "a": []}}',
        '{"a": [0, "no object"]}': '{"a": [0, "no object"]}',
        "7": "7",
        None: None,
    }
    check(lambda value: apply_edits(value, edits), cases)
