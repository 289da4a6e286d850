"""Splitting delimited text into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _literal_pattern(delimiter: str) -> str:
    # split() takes a Java regular expression; quote the delimiter so it is literal.
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_to_rows(
    df: DataFrame,
    col: str,
    delimiter: str = ",",
    keep: list[str] | None = None,
    ordinal: str = "ordinal",
    value: str = "value",
) -> DataFrame:
    """One row per non-empty item of a delimited text column.

    The delimiter is literal (no quoting rules); items lose leading and trailing
    spaces (U+0020 only, tabs stay), empty items are dropped, and the rest are
    numbered from 1 in text order. NULL text gives no rows.
    """
    keep = keep or []
    items = F.filter(
        F.transform(F.split(F.col(col), _literal_pattern(delimiter), -1), lambda x: F.trim(x)),
        lambda x: x != "",
    )
    exploded = df.select(*keep, F.posexplode(items).alias("_pos", value))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(ordinal), value)
