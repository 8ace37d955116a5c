"""Names for columns that are added to tables of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(name: str, table: DataFrame) -> str:
    """``name``, with underscores added until no column of ``table`` has it."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
