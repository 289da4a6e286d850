"""Row hashes used for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between hashed values.
HASH_SEPARATOR = "|"


def row_hash(*parts: Column, encoding: str = "UTF-16LE") -> Column:
    """Lower-case hex SHA-256 of the separator-joined parts.

    The parts are joined with ``|`` (NULL parts are skipped, as CONCAT_WS
    does) and hashed as ``encoding`` bytes; UTF-16LE matches a hash taken over
    national-character text. Pass text columns already formatted as wanted.
    """
    joined = F.concat_ws(HASH_SEPARATOR, *parts)
    return F.sha2(F.encode(joined, encoding), 256)


def timestamp_text(col: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
