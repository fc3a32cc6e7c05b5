"""Change detection for incremental processing, so jobs can skip data unchanged since their last successful run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, to_date, xxhash64

from windrow.functions.columns import fill_null
from windrow.functions.times import is_in_date_range
from windrow.sources import files
from windrow.sources.stores import read_with_schema_of, write_table


class DailyChecksums:
    """Per-day checksums of record keys. Computing them reads only the key and time columns and shuffles one row per day."""

    def __init__(self, df: DataFrame, identity: Sequence[str], ts: str, path: str):
        self.rows = df
        self.ts = ts
        self.path = path
        self.day = to_date(ts).cast("string")
        checksum = F.sum(xxhash64(*identity).cast("decimal(38, 0)")).cast("string")
        self.found = dict(df.groupBy(self.day).agg(checksum).collect())
        self.done = (
            files.read_record(df.sparkSession, path)
            if files.exists(df.sparkSession, path)
            else {}
        )

    def changed(self) -> DataFrame:
        """Return all rows for days whose checksum differs from the last committed one."""
        changed_days = [
            day
            for day, checksum in self.found.items()
            if self.done.get(day) != checksum
        ]
        if not changed_days:
            return self.rows.limit(0)
        return self.rows.where(
            is_in_date_range(self.ts, min(changed_days), max(changed_days))
            & self.day.isin(changed_days)
        )

    def commit(self) -> None:
        """Persist the current checksums. Call this once the job has written all output derived from the rows."""
        files.write_record(self.rows.sparkSession, self.path, self.done | self.found)


def get_cached_summary(summary_df: DataFrame, source_path: str, path: str) -> DataFrame:
    """Return a cached summary of the table at ``source_path``, computing it only for a file listing not seen before.

    The cache lives under ``path``, keyed by a checksum of the source files' paths, sizes and modification times. A
    lookup does not open the source files, and a partially written cache entry is rewritten.
    """
    spark = summary_df.sparkSession
    checksum = fill_null(bit_xor(xxhash64(*files.DataFile._fields)), 0)
    cache_path = f"{path}/{files.list_files_df(spark, source_path).agg(F.hex(checksum)).first()[0]}"
    if not files.is_complete(spark, cache_path):
        write_table(summary_df, cache_path)
    return read_with_schema_of(summary_df, cache_path)
