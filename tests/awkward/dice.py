"""Random data generator and value pools, kept small to force ID and name collisions."""

import random

from estatebook import item_types
from tests.support import uid

COMMON_NAMES = ["Sales", "sales", "Sales "]
EDGE_CASE_NAMES = [
    "Sales.Report",
    "Sales.Report/Sales",
    "Net Sales",
    "H.",
    "HR",
    "Übersicht",
    "ÜBERSICHT 📈",
    "売上",
    "a/b",
    "../up",
    "/abs",
    "",
    "My Staging",
    '<"q" & \\>',
]
VALUES = [
    "srv",
    "SRV",
    "a.b*",
    "$1\\E",
    "",
    "50",
    "5",
    "é📈",
    "#{Port}#",
    "#{Sales_n}#",
    "x'y",
    "%s",
]

# Intentionally malformed.
INVALID_JSON = ["", "<html>", '{"value": [', '{"a": 1} tail', "{}{}", "{'a': 1}"]

TYPES = [*item_types.DEPLOYABLE_TYPES, "Lakehouse", "SQLEndpoint", "Dashboard"]
KINDS = "capacity gateway connection domain tag release_chain user group application".split()

DELETED_ID = uid("deleted")
WORKSPACES = [uid(f"workspace {n}") for n in range(7)]
FOLDERS = {
    ws_id: [uid(f"folder {n} of {ws_id}") for n in range(10)] for ws_id in WORKSPACES
}
OBJECTS = {kind: [uid(f"{kind} {n}") for n in range(6)] for kind in KINDS}

# (item_id, item_type, workspace_id) tuples.
ITEMS = [
    (uid(f"item {n}"), TYPES[n % len(TYPES)], WORKSPACES[n % 7]) for n in range(260)
]
ITEM_IDS = [item_id for item_id, _, _ in ITEMS]


class RandomDataGenerator(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def pick(self, *options):
        return self.choice(options)

    def usually(self, default, *alternatives, rate=0.2):
        return self.choice(alternatives) if self.chance(rate) else default

    def some(self, factory, max_count=3):
        return [factory() for _ in range(self.randint(0, max_count))]

    def name(self):
        return self.usually(self.choice(COMMON_NAMES), *EDGE_CASE_NAMES, rate=0.45)

    def linked_id(self):
        item_id = self.choice(ITEM_IDS[:80])
        return self.usually(item_id, item_id.upper(), DELETED_ID)

    def mistyped(self, value):
        """Return the value, or occasionally a JSON value of another type."""
        return self.usually(value, None, 5, True, {"a": "b"}, ["x"], rate=0.12)

    def record(self, **fields):
        """Build a JSON object with a few fields randomly dropped or given the wrong type."""
        return {
            key: self.mistyped(value)
            for key, value in fields.items()
            if self.chance(0.95)
        }
