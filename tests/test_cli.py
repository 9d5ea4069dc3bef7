"""Tests for the command-line interface."""

import json

import pytest

from estatebook import Output
from estatebook.cli import JOBS, build_parser, main
from tests.support import at, collect_sorted_rows, workspace


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_publishes_result(spark, landing, output):
    reference = {"reference_id": 1, "asked_at": at(0), "kind": "branch"}
    landing.add(
        "name_references",
        [reference | {"scope_text": "Shop", "reference_text": "trunk"}],
    )
    landing.add("workspaces", [workspace("w", "Shop live")])

    suffixes = json.dumps({"trunk": " live"})
    main(
        [
            "resolve_branch_workspaces",
            landing.root,
            "--output",
            output,
            "--suffixes",
            suffixes,
        ]
    )
    result_df = Output(spark, output).read("result")
    assert collect_sorted_rows(result_df) == [
        (1, " live", "Shop live", "w", "resolved")
    ]
