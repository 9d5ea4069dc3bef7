"""Catalog listings, item definitions and name references for the edge-case tenant."""

from estatebook.definitions.main_files import MAIN_FILES
from tests.awkward.dice import (
    COMMON_NAMES,
    DELETED_ID,
    FOLDERS,
    ITEMS,
    KINDS,
    OBJECTS,
    WORKSPACES,
)
from tests.awkward.texts import generate_main_file
from tests.support import (
    at,
    definition_fetch,
    folder,
    item,
    definition_part,
    platform,
    uid,
    workspace,
)


def workspaces(rng):
    for workspace_id in WORKSPACES[:-1]:
        yield workspace(
            workspace_id,
            rng.pick("Shop", "shop") + rng.pick("-DEV", "-PRD"),
            capacity_id=rng.usually(
                OBJECTS["capacity"][0], DELETED_ID, OBJECTS["tag"][0]
            ),
            domain_id=rng.pick(None, DELETED_ID, *OBJECTS["domain"][:3]),
        )


def tenant_objects(rng):
    def make_stage():
        values = (
            uid(rng.random()),
            rng.choice(COMMON_NAMES),
            rng.pick(None, *WORKSPACES),
        )
        return rng.usually(
            dict(zip(("stage_id", "display_name", "workspace_id"), values)), None
        )

    for kind, object_ids in OBJECTS.items():
        for object_id in object_ids:
            yield {
                "object_id": object_id,
                "kind": kind,
                "list_pos": rng.randrange(2),
                "display_name": rng.choice(COMMON_NAMES),
                "user_principal_name": rng.choice(COMMON_NAMES),
                "parent_id": rng.pick(None, OBJECTS["domain"][0], DELETED_ID),
                "stages": rng.some(make_stage, 6),
            }


def role_assignments(rng):
    scopes = dict.fromkeys(WORKSPACES, "workspace") | dict.fromkeys(
        OBJECTS["domain"], "domain"
    )
    for scope_id, scope_kind in scopes.items():
        for principal_id in rng.sample([*OBJECTS["user"], DELETED_ID], 4):
            yield {
                "scope_id": scope_id,
                "scope_kind": rng.usually(scope_kind, "connection"),
                "principal_id": principal_id,
                "role_name": rng.pick(
                    "Admin", "Admin", "Contributor", "Viewer", "admin"
                ),
                "principal": {
                    "kind": rng.pick("User", "Group", "ServicePrincipal", "user", None),
                    "group_details": rng.pick(None, {"email": "team@made-up.example"}),
                },
            }


def folders(rng):
    for workspace_id, folder_ids in FOLDERS.items():
        for folder_id in folder_ids:
            cross_workspace_folder_id = FOLDERS[WORKSPACES[0]][0]
            parent_id = rng.pick(
                None, "", DELETED_ID, cross_workspace_folder_id, *folder_ids[:6]
            )
            yield folder(folder_id, rng.name(), parent_id, workspace_id=workspace_id)


def items(rng):
    lakehouses = [entry for entry in ITEMS[:70] if entry[1] == "Lakehouse"]

    def make_shortcut():
        target_id, _, target_workspace_id = rng.usually(
            rng.choice(lakehouses), ITEMS[3]
        )
        fields = {
            "shortcut_path": rng.usually("t/a", "t/b", None, rate=0.5),
            "target_type": rng.usually("OneLake", "oneLake", "Élan", "", None),
            "target_workspace_id": rng.usually(
                target_workspace_id, WORKSPACES[0], None
            ),
            "target_item_id": target_id,
            "target_path": rng.usually("t/a", "t/b", None, rate=0.5),
            "connection_id": rng.pick(None, OBJECTS["connection"][0], DELETED_ID),
        }
        return rng.usually(fields, None, rate=0.05)

    for item_id, item_type, workspace_id in ITEMS:
        endpoint = {
            "connection_string": "host",
            "endpoint_id": rng.pick("", rng.linked_id()),
        }
        yield item(item_id, item_type, rng.usually(rng.name(), None, rate=0.04)) | {
            "workspace_id": workspace_id,
            "list_pos": rng.randrange(3),
            "description": rng.pick(None, "", 'a "b"\n\t\\ \N{LINE SEPARATOR}📈'),
            "folder_id": rng.pick(None, None, "", rng.choice(FOLDERS[workspace_id])),
            "item_properties": {"connection_string": "other", "sql_endpoint": endpoint},
            "shortcuts": rng.some(make_shortcut),
        }


def generate_definitions(rng, item_rows):
    def make_edge_case_file():
        safe_path = rng.pick("a", "a", "b", "c..d", "Sales.Report/.platform")
        payload = rng.pick("QQ==", "QUI=", "QUJD", "")
        fields = {
            "file_path": rng.usually(safe_path, "../x", "/x", "x//y", "x/", "", None),
            "payload": rng.usually(payload, "QQ", "Q", "Q Q=", "QQ=\n", "Q===", None),
        }
        return rng.usually(fields, None, rate=0.05)

    for row in item_rows:
        for minute in range(rng.pick(0, 1, 1, 1, 2, 3)):
            files = [
                definition_part(".platform", platform(row["display_name"])),
                *rng.some(make_edge_case_file),
            ]
            for item_type, path in MAIN_FILES.items():
                if item_type == row["item_type"] or rng.chance(0.05):
                    files.append(
                        definition_part(
                            path,
                            generate_main_file(
                                rng, item_type, "Sales", is_template=False
                            ),
                        )
                    )
            files = rng.usually(files, None, [], rate=0.1)
            yield definition_fetch(
                row["item_id"], files, minute, workspace_id=row["workspace_id"]
            )


def name_references(rng):
    def pick_name_or_id(name, object_id):
        id_variants = (
            object_id.upper(),
            f"{{{object_id}}}",
            f"urn:uuid:{object_id}",
            object_id[:-1],
            object_id + "\n",
        )
        return rng.pick(name, rng.usually(object_id, *id_variants, rate=0.5))

    for i in range(600):
        (item_id, item_type, workspace_id), kind = rng.choice(ITEMS), rng.choice(KINDS)
        scope = rng.usually(workspace_id, "Shop-DEV", "shop-PRD", "Mill", rate=0.4)
        reference = rng.pick(
            (kind, None, pick_name_or_id(rng.name(), rng.choice(OBJECTS[kind]))),
            ("workspace", None, pick_name_or_id("Shop-DEV", workspace_id)),
            ("item", scope, pick_name_or_id(f"{rng.name()}.{item_type}", item_id)),
            (
                rng.usually(item_type, "Report", "folder"),
                scope,
                pick_name_or_id(rng.name(), item_id),
            ),
            (
                "stage",
                pick_name_or_id(rng.name(), OBJECTS["release_chain"][0]),
                rng.name(),
            ),
            (
                "branch",
                rng.pick("Shop", "Mill"),
                rng.pick("main", "dev", "staging", "Main"),
            ),
        )
        row = dict(zip(("kind", "scope_text", "reference_text"), reference))
        yield row | {"reference_id": -1 - i, "asked_at": at(i)}
