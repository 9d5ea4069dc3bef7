"""Item definitions: unpacking fetches, packing checkouts and comparing versions."""

from estatebook.definitions.checkouts import pack_item_definitions
from estatebook.definitions.comparison import definition_changes
from estatebook.definitions.inventory import estate_inventory
from estatebook.definitions.unpack import unpack_definition_files

__all__ = [
    "definition_changes",
    "estate_inventory",
    "pack_item_definitions",
    "unpack_definition_files",
]
