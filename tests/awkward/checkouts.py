"""Repo files and parameter values for the edge-case tenant. Malformed files are synthetic."""

from estatebook.definitions.main_files import MAIN_FILES
from tests.awkward.dice import (
    COMMON_NAMES,
    INVALID_JSON,
    OBJECTS,
    TYPES,
    VALUES,
    WORKSPACES,
)
from tests.awkward.texts import generate_main_file
from tests.support import parameter, platform, repo_file

_SETTING_NAMES = {
    "SemanticModel": ["Port", "port", "Größe", "ServerEndpoint", "DatabaseId", "a.b"],
    "Notebook": ["n", "max_n", "größe", "N"],
    "DataPipeline": ["A_S_source_database", "A_S_sink_artifact_id", "A_T_sink_name"],
    "Dataflow": ["Q_workspaceId", "Q_lakehouseId", "R_1_warehouseId", "workspaceId"],
}


def repo_files(rng):
    for workspace_id in WORKSPACES:
        files = {"workspaces_roles.json": _roles(rng)}
        for _ in range(48):
            files |= _item_folder(rng)
        for name in COMMON_NAMES:
            model = {
                "name": rng.mistyped(rng.pick(*COMMON_NAMES, "New")),
                "z": [1.5],
                "a": "é",
            }
            files[f"src/{name}.Dataflow/model.json"] = rng.usually(
                model, '{"name": "cut'
            )
        yield from (
            repo_file(path, content, workspace_id) for path, content in files.items()
        )


def parameter_values(rng, files):
    for file in files:
        item_path, _, file_name = file["file_path"].rpartition("/")
        names = _SETTING_NAMES.get(item_path.rpartition(".")[2], ["kit", "tools"])
        for list_pos in range(rng.randint(0, 7) if file_name == ".platform" else 0):
            name, value = rng.choice(names), rng.pick(
                *VALUES, "#{A_S_sink_artifact_id}#"
            )
            param_type = rng.pick(
                "string", "string", "numeric", "boolean", "library", "library"
            )
            yield parameter(
                item_path, list_pos, name, value, param_type, file["workspace_id"]
            )


def _roles(rng):
    def make_assignment():
        return rng.record(
            user_uuid=rng.choice(OBJECTS["user"][:5]),
            user_type=rng.pick("User", "Group", "Group", "Robot"),
            role=rng.pick("Admin", "Viewer", "Viewer", "viewer"),
        )

    return rng.usually(rng.some(make_assignment, 9), "[{}, 1]", "{}")


def _item_folder(rng):
    item_type = rng.usually(rng.pick(*MAIN_FILES), *TYPES, rate=0.4)
    name = rng.usually(
        rng.pick("Sales", "sales"), "Übersicht", "HR", f"Sales.{item_type} copy"
    )
    edge_case_parents = (
        "src/Sales",
        "src/a/src/b",
        "src/src",
        "src/HR.Report",
        "outside",
    )
    parent = rng.usually("src", *edge_case_parents, rate=0.55)

    extra_path = rng.pick(
        ".pbi/cache.abf", "x/.pbi/cache.abf", "a", "notes.py", '📈 "q".json'
    )
    files = {
        extra_path: rng.pick(
            b"", b"A", b"\xe2\x82 a-dev.db.example\r\n", b"#{a}# #{}# #{a}#"
        )
    }
    if rng.chance(0.95):
        bad_metadata = platform(5), platform("HR"), b"\xff", rng.choice(INVALID_JSON)
        files[".platform"] = rng.usually(platform(name), *bad_metadata, rate=0.3)
    if item_type in MAIN_FILES and rng.chance(0.9):
        item_name = name.partition(f".{item_type}")[0]
        files[MAIN_FILES[item_type]] = generate_main_file(
            rng, item_type, item_name, rng.chance(0.6)
        )
    return {
        f"{parent}/{name}.{item_type}/{rel_path}": content
        for rel_path, content in files.items()
    }
