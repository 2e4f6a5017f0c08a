"""Computing costly per-row values once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict) -> DataFrame:
    """Add ``columns`` (name -> expression), each computed once per row.

    Catalyst pushes a filter below the projection that defines the columns it
    reads, rewriting the condition in terms of the projection's input; when a
    costly value such as the split of a log line is read by several
    conditions, each would derive it again from the raw text.  Producing the
    values through a one-row ``inline`` generator keeps such filters above it,
    so every value is computed once per row and shared, inside the same
    whole-stage code.
    """
    keep = [F.col(c) for c in df.columns if c not in columns]
    produced = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(produced)))

