"""String column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alphaloom.functions.dates import as_col

# Leading or trailing white space of any kind (Unicode classes, carriage returns).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(c: str | Column) -> Column:
    """Trim every kind of white space (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")
