"""Synthetic main definition files for the edge-case tenant. Some are intentionally corrupted."""

import json

from tests.awkward.dice import OBJECTS, VALUES


def generate_main_file(dice, item_type, item_name, is_template):
    """Generate a main definition file as bytes. In a template, most values are placeholders."""

    def value(placeholder, literal):
        name = placeholder.format(item=item_name)
        return f"#{{{name}}}#" if is_template and dice.chance(0.8) else literal

    content = _GENERATORS[item_type](dice, value).encode()
    corrupted = (
        content.replace(b"\n", b"\r\n"),
        content + b"\xff",
        content + b"\n>>>>>>> theirs",
    )
    return dice.usually(content, *corrupted)


def _model(dice, value):
    def make_line():
        name = dice.pick("Port", "port", "Größe", "ExportPort", "DatabaseId")
        param_value = value(name, dice.choice(VALUES))
        server = value("ServerEndpoint", "srv")
        database = value("DatabaseId", dice.linked_id())
        return dice.pick(
            f'expression {name} = "{param_value}" meta []',
            f'expression\t{name}="{param_value}"',
            f"expression {name} = {value(name, '#date(2025, 1, 1)')}",
            f'x = Sql.Database( "{server}" ,"{database}")',
            f"{name} = '{param_value}'",
        )

    return "\n".join(dice.some(make_line, 6))


def _notebook(dice, value):
    def make_line():
        name = dice.pick("n", "max_n", "größe")
        text = dice.choice(VALUES)
        string_literals = f'"{text}"', f"f'{text}'", f'f"{text}"', "'k = 7'"
        literal = dice.pick(*string_literals, "5", "50.5", "-5", "True")
        param_value = value("{item}_" + name, literal)
        return (
            name
            + dice.usually(" = ", "=")
            + (literal if param_value == literal else f'"{param_value}"')
        )

    header = dice.usually("# PARAMETERS CELL ***  \n\n", "", rate=0.1)
    cell = dice.usually("\n", "").join(dice.some(make_line, 6))
    return f"n = 5\n{header}{cell}\n" + dice.pick(
        "", "# CELL ***\nn = 50\n", "# METADATA\nq = 1"
    )


def _data_movement(dice, value):
    def make_copy_step():
        connection = dice.pick(OBJECTS["connection"][0], "gone")
        source = {
            "typeProperties": dice.record(database=value("A_S_source_database", 'd"b')),
            "externalReferences": dice.record(connection=connection),
        }
        artifact_id = value("A_S_sink_artifact_id", dice.linked_id())
        sink_properties = {
            "typeProperties": dice.record(workspaceId="w", artifactId=artifact_id)
        }
        sink = {"linkedService": dice.record(name="store", properties=sink_properties)}
        endpoints = dice.record(
            source={"datasetSettings": source}, sink={"datasetSettings": sink}
        )
        name = dice.pick("S", "T", 'é"')
        return dice.mistyped(
            dice.record(name=name, typeProperties=endpoints, unknown=1.5)
        )

    def make_activity():
        return dice.mistyped(
            dice.record(
                name="A", typeProperties={"activities": dice.some(make_copy_step)}
            )
        )

    definition = {
        "unknown": 1,
        "properties": dice.record(activities=dice.some(make_activity)),
    }
    return json.dumps(dice.mistyped(definition), indent=dice.pick(None, 2))


def _dataflow(dice, value):
    def make_section():
        query = dice.pick("Q", "R_1", "Größe")

        def make_id_assignment():
            key = dice.pick(
                "workspaceId", "lakehouseId", "warehouseId", "semanticModelId"
            )
            param_value = value(
                f"{{item}}_{query}_{key}", dice.pick("ab-1", dice.linked_id())
            )
            return key + dice.usually(" = ", "=") + f'"{param_value}"'

        assignments = ", ".join(dice.some(make_id_assignment))
        return f"shared {query}_DataDestination = let\n  [{assignments}]\nin\n  Target;"

    return "\n".join(dice.some(make_section, 4))


def _report(dice, value):
    model = dice.pick("Sales", "Sales", "sales", '"Sales"', "HR", "Unknown")
    keyword = dice.usually("initial catalog", "Initial Catalog")
    model_id = dice.pick("", f";SemanticModelId={dice.linked_id()}")
    by_connection = dice.record(
        connectionString=f"Data Source=bi://host/Shop-DEV;{keyword}={model}{model_id}",
        pbiModelDatabaseName=dice.linked_id(),
    )
    by_path = dice.mistyped(dice.record(path=f"../{model}.SemanticModel"))
    binding = dice.usually(
        {"byConnection": by_connection}, {"byPath": by_path}, {}, rate=0.35
    )
    return json.dumps(
        dice.mistyped({"z": 1.5, "datasetReference": binding, "a": "é"}), indent=1
    )


def _environment(dice, value):
    lines = dice.some(
        lambda: dice.pick("  - kit==1.0", "- é==2 # note", "# - old==1", "  - any")
    )
    return "\n".join(["dependencies:", *lines])


_GENERATORS = {
    "SemanticModel": _model,
    "Notebook": _notebook,
    "DataPipeline": _data_movement,
    "Dataflow": _dataflow,
    "Report": _report,
    "Environment": _environment,
}
