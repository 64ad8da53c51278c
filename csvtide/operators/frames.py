"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, **columns) -> DataFrame:
    """Add per-row values computed exactly once.

    The optimizer may inline a projected expression into every place that
    uses it: into the body of a higher-order function, where it would run
    once per array element, or into a filter pushed below an exchange,
    where it would run a second time.  For a JSON parse or a regular
    expression over a whole file that multiplies the work.  Producing the
    values through a one-row generator makes them plain attributes
    downstream, so they are computed once and filters on them stay above.
    """
    return df.select("*", F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))))
