"""API call log for the edge-case tenant. Tokens and malformed bodies are synthetic test data."""

import json

from tests.awkward.dice import COMMON_NAMES, ITEM_IDS, INVALID_JSON, WORKSPACES
from tests.support import at, api_call, uid


def api_responses(dice):
    for dataset, (num_requests, max_calls, make_body) in _DATASETS.items():
        for request_no in range(num_requests):
            workspace_id = dice.choice(WORKSPACES)
            start = dice.randrange(0, 240, 30)
            first_call_no = dice.usually(0, -1, 1, rate=0.1)
            for call_no in range(
                first_call_no, dice.pick(max_calls, dice.randint(1, max_calls))
            ):
                body = json.dumps(make_body(dice), indent=dice.pick(None, 1))
                body = dice.usually(
                    body, *INVALID_JSON, "[1]", "null", " {} ", rate=0.03
                )
                row = api_call(
                    dataset, uid((dataset, request_no)), call_no, body, start + call_no
                ) | {
                    "workspace_id": dice.usually(workspace_id, WORKSPACES[0], rate=0.1),
                    "item_id": dice.choice(ITEM_IDS[:6]),
                    "landed_at": at(start + call_no + dice.pick(0, 10, 10.01)),
                    "headers": dice.some(lambda: _header(dice)),
                }
                if dice.chance(0.98):
                    yield dice.usually(
                        row, row | {"ok": False, "status_code": 429}, rate=0.03
                    )


def _header(dice):
    name = dice.pick(
        "Authorization", "AUTHORIZATION", "authorization ", "X-Authorization", None
    )
    value = dice.pick("Bearer made-up", "bearer made-up", "Bearer", None)
    return dice.usually({"header_name": name, "header_value": value}, None, rate=0.1)


def _page(dice):
    def make_entry():
        identifier = dice.choice(ITEM_IDS[:6])
        name = dice.pick(*COMMON_NAMES, "../up")
        fields = dice.record(
            id=identifier,
            objectId=identifier,
            type="Report",
            name=name,
            displayName=name,
            description=dice.pick("", "d"),
            folderId=dice.pick("f", "g"),
            autoScale_maxNodeCount="clash",
            autoScale={"maxNodeCount": dice.pick(4, "4")},
            startTime=dice.pick("2025-01", "2025-02"),
            status=dice.pick("Failed", "Success"),
            connectionDetails={"server": dice.mistyped(name)},
        )
        return dice.mistyped(fields)

    page = {"value": dice.mistyped(dice.some(make_entry, 6))}
    return dice.usually(
        page | {"continuationToken": dice.pick("", None, "t", "t", "t", 7)}, page
    )


def _poll(dice):
    return dice.record(
        status=dice.usually("Running", "Succeeded", "Undefined", "failed", rate=0.15)
    )


def _git_status(dice):
    commits = dice.record(
        workspaceHead=dice.usually("b", "a", ""), remoteCommitHash="a"
    )
    return commits | {
        "changes": dice.some(lambda: dice.mistyped(dice.record(remoteChange="Added")))
    }


def _settings(dice):
    pool = {"defaultPool": {"name": dice.choice(COMMON_NAMES)}}
    timeout = {"sessionTimeoutInMinutes": dice.pick(20, -1, "20", 2.5, 2**40)}
    return dice.record(pool=pool, job=timeout, empty={}, value=1)


def _document(dice):
    pool = {"name": dice.choice(COMMON_NAMES)}
    return dice.record(instancePool=pool, z=[{"b": "é📈", "a": 1e100}], a="/\n")


# Dataset -> (number of requests, maximum calls per request, response body generator).
_DATASETS = {
    "items": (70, 3, _page),
    "pools": (15, 2, _page),
    "legacy_dataflows": (15, 2, _page),
    "legacy_transactions": (10, 1, _page),
    "legacy_datasources": (10, 1, _page),
    "operations": (70, 13, _poll),
    "git_status": (70, 23, _git_status),
    "compute_settings": (15, 1, _settings),
    "environment_compute": (15, 1, _document),
    "legacy_definition": (8, 1, _document),
}
