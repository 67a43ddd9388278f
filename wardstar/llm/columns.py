"""Names for temporary columns beside columns that a caller chose."""

from pyspark.sql import DataFrame


def free_name(rows: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``rows`` has that name in any case."""
    taken = {c.lower() for c in rows.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
