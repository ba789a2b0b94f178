"""Analytics for a national immunisation registry on Apache Spark.

Load and validate the registry tables, then answer questions about staffing,
batch logistics, stock, coverage, vaccine safety and contact tracing. Each
analysis is a function from a `Registry` to a lazy DataFrame.
"""

from immunolytics.registry import Registry
from immunolytics.session import build_session

__all__ = ["Registry", "build_session"]
