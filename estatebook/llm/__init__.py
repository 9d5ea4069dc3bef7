"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Each module implements one DataFrame operator; `jobs` applies them to a directory of tables. Unless
documented otherwise, operators read the ``doc_id`` and ``text`` columns and treat null text as
empty. Operators that add columns overwrite existing columns of the same name and preserve all
others, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
