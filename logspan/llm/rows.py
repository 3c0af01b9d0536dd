"""Row numbers that connect a decision with the row it is about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.session import materialize

_NUMBER = "_row_number_"


def store_numbered(docs: DataFrame) -> DataFrame:
    """Save ``docs`` with a number for each row, unless it has such numbers.

    Keys may be missing or repeated; the numbers are neither.  They are saved
    because Spark would number the same files differently when executors have
    come or gone in between.
    """
    if _NUMBER in docs.columns:
        return docs
    return materialize(docs.withColumn(_NUMBER, F.monotonically_increasing_id()), "numbered-rows")


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ``row``, the saved number of each row.  A column of the same name is replaced.

    Rows without saved numbers get new ones, in the order in which Spark reads
    them; these hold for a single read only.
    """
    return docs.withColumn("row", F.col(_NUMBER) if _NUMBER in docs.columns else F.monotonically_increasing_id())


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs``, from ``store_numbered``, whose number is in ``rows``, without the numbers."""
    return docs.join(rows.select(F.col("row").alias(_NUMBER)), _NUMBER, "left_semi").drop(_NUMBER)
