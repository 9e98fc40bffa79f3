"""Telling rows apart that may share an id, or have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.snapshots import fresh_folder, write_snapshot


def with_row_keys(df: DataFrame) -> DataFrame:
    """A ``row_key`` per row of ``df``, and the whole row as a struct, so no column can clash with the key.

    Written once, so every later read finds the same keys.
    """
    keyed = df.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*(df[c] for c in df.columns)).alias("row"))
    return write_snapshot(keyed, fresh_folder(df.sparkSession, "rows"))
