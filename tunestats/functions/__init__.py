"""Column expressions: UTC days of epoch seconds, JSON field access, shares."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of_total(part: str | Column, total: str | Column) -> Column:
    """``part * 100.0 / total`` as a double, multiplied before dividing, unrounded."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return p.cast("double") * F.lit(100.0) / t
