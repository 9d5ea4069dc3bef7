"""Tests for the three-way merge of a checkout and its workspace, for all file change cases."""

import itertools

import pytest

from estatebook import Output, plans
from tests.support import (
    at,
    definition_fetch,
    flagged,
    item,
    item_folder,
    platform,
    collect_sorted_rows,
    unpack_definition,
)

# Each file name encodes its content in the base, checkout and workspace; "-" means absent.
CASES = list(map("".join, itertools.product("-abc", repeat=3)))
BASE, CHECKOUT, WORKSPACE = range(3)


def make_branch_files(branch_index, name, cases):
    files = {case: case[branch_index] for case in cases if case[branch_index] != "-"}
    return {".platform": platform(name), **files}


def land_tenant(land, **cases_by_item):
    """Land one report per keyword argument, each with a pre-base fetch the merge must ignore."""
    tables = {"catalog_items": [], "repo_files": [], "item_definitions": []}
    for name, cases in cases_by_item.items():
        tables["catalog_items"].append(item(name, "Report", name))
        tables["repo_files"] += item_folder(
            f"src/{name}.Report", name, make_branch_files(CHECKOUT, name, cases)
        )
        history = [
            {"ancient": "x"},
            make_branch_files(BASE, name, cases),
            make_branch_files(WORKSPACE, name, cases),
        ]
        tables["item_definitions"] += [
            definition_fetch(name, files, n) for n, files in enumerate(history)
        ] * 2
    return land(**tables)


def expected_merge_result(case, prefer):
    base, ours, theirs = case
    if len(set(case)) == 3:
        return ours if prefer == "checkout" else theirs
    return theirs if ours == base else ours


@pytest.mark.parametrize("prefer", [None, "checkout", "workspace"])
def test_merge_propagates_changes_in_both_directions(prefer, spark, land, output):
    conflict_cases = [case for case in CASES if len(set(case)) == 3]
    cases = {
        "all": CASES,
        "calm": sorted(set(CASES) - set(conflict_cases)),
        "behind": ["aab", "aaa"],
    }
    plan_df = plans.checkout_merge(
        spark, land_tenant(land, **cases), output, prefer=prefer
    )
    changes = collect_sorted_rows(
        plan_df, "relative_path", "checkout_change", "workspace_change"
    )
    assert {("-ab", "added", "added"), ("a-b", "removed", "changed")} < set(changes)
    conflicts = collect_sorted_rows(
        flagged(spark, output, "file_merge"), "item_id", "relative_path"
    )
    assert conflicts == ([] if prefer else [("all", case) for case in conflict_cases])

    out = Output(spark, output)
    definitions = dict(
        collect_sorted_rows(out.read("merged_definitions"), "item_id", "definition")
    )
    assert sorted(definitions) == (["all", "calm"] if prefer else ["calm"])
    for name, definition in definitions.items():
        expected = {case: expected_merge_result(case, prefer) for case in cases[name]}
        files = unpack_definition(definition)
        assert files.pop(".platform") and files == {
            c: t for c, t in expected.items() if t != "-"
        }

    updates = dict(
        collect_sorted_rows(out.read("checkout_updates"), "file_path", "file_bytes")
    )
    assert updates == {
        f"src/{name}.Report/{case}": expected_merge_result(case, prefer)
        .strip("-")
        .encode()
        or None
        for name in [*definitions, "behind"]
        for case in cases[name]
        if expected_merge_result(case, prefer) != case[CHECKOUT]
    }


@pytest.mark.parametrize(
    ("minute", "outcome"),
    [(-1, "conflict"), (1, "keep_workspace"), (2, "take_checkout")],
)
def test_last_sync_time_determines_merge_base(minute, outcome, spark, land):
    plan_df = plans.checkout_merge(
        spark, land_tenant(land, one=["aab"]), since=str(at(minute))
    )
    assert collect_sorted_rows(plan_df, "relative_path", "outcome") == [
        ("aab", outcome)
    ]


def test_invalid_fetch_is_not_treated_as_file_deletion(spark, land, output):
    latest = {"cut": [{"file_path": "f", "payload": "YQ="}], "empty": [], "null": None}
    source = land(
        catalog_items=[item(name, "Report", name) for name in latest],
        repo_files=[
            f for name in latest for f in item_folder(f"src/{name}.Report", name)
        ],
        item_definitions=[definition_fetch(name, {"f": "a"}) for name in latest]
        + [definition_fetch(name, files, 1) for name, files in latest.items()],
    )
    assert plans.checkout_merge(spark, source, output).isEmpty()
    flagged_items = collect_sorted_rows(
        flagged(spark, output, "merged_items"), "item_id", "problem"
    )
    assert flagged_items == [(name, "broken_fetch") for name in latest]
