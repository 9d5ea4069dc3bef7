"""Pure-Python, file-by-file reference implementations used to verify the Spark text jobs."""

import json
import re
from collections import defaultdict
from typing import NamedTuple

PLACEHOLDER_PATTERN = re.compile(r"#\{([^{}\r\n]*)\}#")

MAIN_FILES = {
    "model": (".SemanticModel", "definition/expressions.tmdl"),
    "notebook": (".Notebook", "notebook-content.py"),
    "copy_activity": (".DataPipeline", "pipeline-content.json"),
    "dataflow": (".Dataflow", "mashup.pq"),
    "report": (".Report", "definition.pbir"),
}
DATAFLOW_KEYS = ("workspaceId", "lakehouseId", "warehouseId", "semanticModelId")
COPY_FIELDS = {
    "source_database": "source.datasetSettings.typeProperties.database",
    "source_connection": "source.datasetSettings.externalReferences.connection",
    "sink_workspace_id": "sink.datasetSettings.linkedService.properties.typeProperties.workspaceId",
    "sink_artifact_id": "sink.datasetSettings.linkedService.properties.typeProperties.artifactId",
}
MALFORMED = object()


class MainFile(NamedTuple):
    key: tuple
    folder: str
    name: str
    text: str | None
    settings: list


def try_decode(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def try_parse_json(text, **options):
    try:
        return json.loads(text, **options)
    except (TypeError, ValueError):
        return MALFORMED


def get_nested(value, path, expected_type=str):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, expected_type) else None


def main_files(tables, family):
    settings = defaultdict(list)
    for row in sorted(tables["parameter_values"], key=lambda row: row["list_pos"]):
        if row["parameter_value"] is not None:
            entry = row["parameter_name"], row["parameter_value"], row["parameter_type"]
            settings[row["workspace_id"], row["item_path"]].append(entry)
    suffix, rel_path = MAIN_FILES[family]
    for row in tables["repo_files"]:
        workspace_id = row["workspace_id"]
        path = row["file_path"]
        if path.endswith(f"{suffix}/{rel_path}"):
            folder = path.removesuffix(f"/{rel_path}")
            name = folder.rpartition("/")[2].partition(suffix)[0]
            text = try_decode(row["file_bytes"])
            yield MainFile(
                (workspace_id, path), folder, name, text, settings[workspace_id, folder]
            )


def readable_files(tables, family):
    return [file for file in main_files(tables, family) if file.text is not None]


def model_values(text):
    matches = re.findall(r'expression\s+(\w+)\s*=\s*"([^"]*)"', text)
    matches += re.findall(r"expression\s+(\w+)\s*=\s*(#\w+\([^)]*\))", text)
    for source in re.findall(
        r'Sql\.Database\s*\(\s*"([^"]+)"\s*,\s*"([^"]+)"\s*\)', text
    ):
        matches += zip(("ServerEndpoint", "DatabaseId"), source)
    last_values = {
        name: value
        for name, value in matches
        if (value[:2], value[-2:]) != ("#{", "}#")
    }
    return [(name, value, "string") for name, value in last_values.items()]


def notebook_values(text):
    _, *after_header = re.split(r"# PARAMETERS CELL \*+\s*\n", text, maxsplit=1)
    cell = re.split("# METADATA|# CELL|# MARKDOWN", "".join(after_header))[0]
    patterns_by_type = {
        "string": [r'"([^"]*)"', r'f"([^"]*)"', r"'([^']*)'", r"f'([^']*)'"],
        "numeric": [r"(\d+(?:\.\d+)?)"],
        "boolean": [r"(True|False)"],
    }
    return [
        (name, value, param_type)
        for param_type, patterns in patterns_by_type.items()
        for pattern in patterns
        for name, value in re.findall(r"(\w+)\s*=\s*" + pattern, cell)
        if not re.search(r"\{[^}]+\}", value)
    ]


def dataflow_values(text):
    return [
        (f"{query}_{key}", value, "string")
        for query, body in re.findall(
            r"(?s)shared\s+(\w+)_DataDestination\s*=\s*let(.*?)in\s*\w+;", text
        )
        for key in DATAFLOW_KEYS
        for value in re.findall(key + r'\s*=\s*"([a-f0-9-]+)"', body)[:1]
    ]


VALUES = {
    "model": model_values,
    "notebook": notebook_values,
    "dataflow": dataflow_values,
}


def _replace_in_model(text, replacements):
    num_changes = 0
    for name, old, new in replacements:
        name, old = re.escape(name), re.escape(old)
        patterns = (
            rf'(expression\s+{name}\s*=\s*"){old}(")',
            rf'(Sql\.Database\s*\(\s*"){old}("\s*,)',
            rf'(Sql\.Database\s*\([^"]*"[^"]*"\s*,\s*"){old}(")',
            rf'({name}\s*=\s*"){old}(")',
            rf"({name}\s*=\s*'){old}(')",
            rf"(expression\s+{name}\s*=\s*){old}()",
        )
        template = r"\g<1>" + new.replace("\\", r"\\") + r"\g<2>"
        results = (
            re.sub(pattern, template, text, flags=re.IGNORECASE) for pattern in patterns
        )
        result = next((result for result in results if result != text), text)
        num_changes, text = num_changes + (result != text), result
    return num_changes, text


def _replace_literals(text, replacements):
    num_changes = 0
    for variants, new in replacements:
        for variant in [variant for variant in variants if variant in text][:1]:
            num_changes, text = num_changes + 1, text.replace(variant, new)
    return num_changes, text


def hide(family, text, item_name):
    """Replace parameter values with placeholders and return (replacement count, template)."""
    values = VALUES[family](text)
    if family == "model":
        return _replace_in_model(text, [(n, v, "#{%s}#" % n) for n, v, _ in values])
    replacements = []
    for name, value, param_type in values:
        key, literals = name, [f'"{value}"', f'f"{value}"', f"'{value}'", f"f'{value}'"]
        if family == "dataflow":
            key, literals = name.rpartition("_")[2], literals[:1]
        variants = [
            f"{key} = {literal}"
            for literal in (literals if param_type == "string" else [value])
        ]
        replacements.append((variants, '%s = "#{%s_%s}#"' % (key, item_name, name)))
    return _replace_literals(text, replacements)


def fill(family, text, item_name, settings):
    """Replace placeholders with setting values and return (replacement count, rendered text)."""
    last_values = {name: value for name, value, _ in settings}
    if family == "model":
        return _replace_in_model(
            text, [(n, "#{%s}#" % n, v) for n, v in last_values.items()]
        )
    if family == "copy_activity":
        suffixes = tuple(f"_{field}" for field in COPY_FIELDS)
        replacements = [
            (["#{%s}#" % n], v) for n, v in last_values.items() if n.endswith(suffixes)
        ]
        return _replace_literals(text, replacements)
    replacements = []
    for name, value, param_type in settings:
        key = name
        literal = {"string": f'"{value}"', "numeric": value, "boolean": value}.get(
            param_type
        )
        if family == "dataflow":
            _, separator, key = name.rpartition("_")
            literal = f'"{value}"' if separator and key in DATAFLOW_KEYS else None
        if literal is not None:
            replacements.append(
                (['%s = "#{%s_%s}#"' % (key, item_name, name)], f"{key} = {literal}")
            )
    return _replace_literals(text, replacements)


def templatize_copy_steps(document):
    """Insert placeholders into a parsed pipeline definition in place and return them in order."""
    placeholders = []
    for activity in get_nested(document, "properties.activities", list) or []:
        for step in get_nested(activity, "typeProperties.activities", list) or []:
            for field, path in COPY_FIELDS.items():
                names = [get_nested(activity, "name"), get_nested(step, "name"), field]
                if None not in (*names, get_nested(step, f"typeProperties.{path}")):
                    placeholders.append("#{%s}#" % "_".join(names))
                    parent_path, _, key = f"typeProperties.{path}".rpartition(".")
                    get_nested(step, parent_path, dict)[key] = placeholders[-1]
    return placeholders


def rendered_texts(tables):
    """Map each template file's key to (family, template text, rendered text)."""
    return {
        file.key: (
            family,
            file.text,
            fill(family, file.text, file.name, file.settings)[1],
        )
        for family in ("model", "notebook", "copy_activity", "dataflow")
        for file in readable_files(tables, family)
    }


def catalog_name(document):
    connection = (
        get_nested(document, "datasetReference.byConnection.connectionString") or ""
    )
    return next(iter(re.findall("initial catalog=([^;]+)", connection)), None)


def connections(tables):
    """Map each report's file key to (outcome, model name, model ID, new connection string)."""
    workspace_names = {
        row["workspace_id"]: row["display_name"] for row in tables["workspaces"]
    }
    model_ids = {}
    for row in sorted(
        tables["catalog_items"], key=lambda row: (row["list_pos"], row["item_id"])
    ):
        if row["item_type"] == "SemanticModel" and row["display_name"] is not None:
            model_ids.setdefault(
                (row["workspace_id"], row["display_name"]), row["item_id"]
            )

    results = {}
    for file in main_files(tables, "report"):
        document = try_parse_json(file.text)
        workspace_name = workspace_names.get(file.key[0])
        path = get_nested(document, "datasetReference.byPath.path")
        name = catalog_name(document)
        if path is not None:
            name = path.rpartition("/")[2].partition(".SemanticModel")[0]
        model_id = model_ids.get((file.key[0], name))
        failure_conditions = {
            "malformed": not isinstance(document, dict),
            "no_model_name": name is None,
            "model_not_found": model_id is None,
            "unknown_workspace": workspace_name is None,
        }
        outcome = next(
            (reason for reason, failed in failure_conditions.items() if failed),
            "rebound",
        )
        connection = (
            f"Data Source=bi://api.bi.example/v1.0/myorg/{workspace_name};initial catalog={name};"
            f"integrated security=ClaimsToken;semanticmodelid={model_id}"
        )
        results[file.key] = (
            outcome,
            name,
            model_id,
            connection if outcome == "rebound" else None,
        )
    return results
