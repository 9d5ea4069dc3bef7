"""Inventory, export, template and deploy the estate of a BI tenant with Spark.

Every domain package has two API layers. Transformations take DataFrames and return a DataFrame.
Jobs take ``(spark, source)``, where ``source`` is the directory of landed tables, write any outputs
and return their result. A package's ``__all__`` lists its jobs.
"""

from estatebook.session import build_session
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

__version__ = "0.1.0"

__all__ = ["Estate", "Output", "build_session"]
