"""Conflicting or malformed support files, and deployments that overlap with refreshes."""

from tests.support import at, repo_file

MAPPINGS = [
    '{"main": "-PRD", "dev": "-DEV", "next": "V", "main": "-QA", "staging": "-STG"}',
    '{"dev": "-DEV", "dev": 7, "main": "-PRD", "é": "-UAT", "empty": "", "b": "-UAT"}',
    '{"main": "-prd", "dev": null}',
    '["main", "-PRD"]',
    '{"main": "-PRD"',
    b"\xff",
]


def support_files(rng, tables):
    existing_keys = {
        (row["workspace_id"], row["file_path"]) for row in tables["support_files"]
    }
    workspace_ids = sorted({row["workspace_id"] for row in tables["workspaces"]})
    for workspace_id in ["unlisted", *workspace_ids]:
        roles = [
            {
                "user_uuid": rng.choice(["p", "q", None]),
                "role": rng.choice(["Owner", 1, "owner"]),
            }
            for _ in range(4)
        ]
        files = {"branches.json": rng.choice(MAPPINGS), "connections_roles.json": roles}
        for path, content in files.items():
            if (workspace_id, path) not in existing_keys:
                yield repo_file(path, content, workspace_id)


def generate_operations(rng, tables):
    for i, refresh in enumerate(rng.sample(tables["refreshes"], 60)):
        step = {"item_type": "SemanticModel", "target_item_id": refresh["model_id"]}
        statuses = ["Succeeded", "Succeeded", "Failed", None]
        for minute in range(2):
            steps = [
                step
                | {
                    "diff_state": "New",
                    "step_status": rng.choice(statuses),
                    "error_code": code,
                }
                for code in (None, "first", "second")
            ]
            yield rng.choice(tables["release_operations"]) | {
                "operation_id": -1 - i,
                "start_time": refresh[rng.choice(["start_time", "end_time"])],
                "end_time": refresh[rng.choice(["start_time", "end_time"])],
                "steps": rng.choice([None, [], [*steps, None], steps]),
                "seen_at": at(minute),
            }
