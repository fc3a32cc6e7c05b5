"""Staging of archived tables as input batches for a stream.

A table with many files is streamed in place. However, Spark's file source reads whole files in no particular order and
does not detect rewritten files. Where that matters, a replay first copies the table's new data into numbered batches.
Each such *poll* records the files it found, so the next poll stages only new or changed files.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, when

from windrow.functions.columns import fill_null
from windrow.functions.times import time_bucket, time_literal
from windrow.sources import files
from windrow.sources.stores import create_empty_df, write_without_shuffle
from windrow.sources.tables import Table
from windrow.streaming.tables import StateTable

BATCH_BYTES = 16 << 30
MIN_BATCHES = 3
_EXCLUDED_BATCH = -1


class Poll(NamedTuple):
    """Metadata for one poll: all files ``found``, the batch count for the new files, and the latest timestamp so far."""

    number: int
    found: list[files.DataFile]
    n_deliveries: int
    newest: str | None = None


class PollSegment(NamedTuple):
    """A time range of one poll's rows, from ``second`` (seconds since ``datetime.min``) to the poll's next segment."""

    second: int
    poll_no: int

    @property
    def start(self) -> datetime:
        return datetime.min + timedelta(seconds=self.second)


class Inbox:
    """Staging area for one table's input batches to one job, stored under the job's ``root``.

    Input is split into one batch per ``batch_bytes`` of files, with a minimum of three batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        root: str,
        batch_bytes: int = BATCH_BYTES,
    ):
        self.spark = spark
        self.table = table
        self.root = root
        self.batch_bytes = batch_bytes
        self.glob = f"{root}/inbox/*"

    def offer(self, data_dir: str) -> tuple[str, int]:
        """Return the path to stream and the number of files per batch, for a job that does not need ordered input.

        The table is streamed in place unless it started with too few files for several batches, was moved, or had a
        file rewritten. From then on it is copied to the inbox; the jobs count redelivered records only once.
        """
        path = self.table.path(data_dir)
        if not files.exists(self.spark, f"{self.root}/polls"):
            listing_df = files.list_files_df(self.spark, path)
            n_files, n_bytes = listing_df.agg(
                count("*"), fill_null(F.sum("size"), 0)
            ).first()
            if self._stays_in_place(path, listing_df, n_files):
                return path, max(n_files // self._n_deliveries(n_bytes), 1)
        return self.glob, self._deliver(data_dir)

    def cut(
        self,
        data_dir: str,
        ts_col: str,
        min_ts: datetime | None,
        segment_seconds: int | None = None,
    ) -> None:
        """Partition the rows of all new files into time segments of ``segment_seconds``, or of equal width if unset.

        Rows before ``min_ts`` are quarantined instead (see ``set_aside``).
        """
        last_poll = self._last_poll("stretches")
        poll, new_df = self._poll(data_dir, last_poll)
        if new_df is None:
            return
        second = time_bucket(ts_col, 1)
        is_on_time = col(ts_col) >= time_literal(min_ts or datetime.min)
        latest_ts = greatest(
            F.max(ts_col), lit(last_poll.newest).cast("timestamp_ntz")
        ).cast("string")
        bounds = (fill_null(agg_func(second), 0) for agg_func in (F.min, F.max))
        min_second, max_second, latest_ts = (
            new_df.where(is_on_time).agg(*bounds, latest_ts).first()
        )
        origin, width = (
            (0, segment_seconds)
            if segment_seconds
            else (min_second, (max_second - min_second) // poll.n_deliveries + 1)
        )
        segment_start = when(
            is_on_time, second - pmod(second - origin, lit(width))
        ).otherwise(_EXCLUDED_BATCH)
        self._record(poll._replace(newest=latest_ts))
        write_without_shuffle(
            new_df.withColumn("stretch", segment_start),
            self._folder("stretches", poll.number),
            ["stretch"],
        )

    def newest(self) -> datetime | None:
        """Return the latest timestamp staged into a segment so far."""
        latest_iso = self._last_poll("stretches").newest
        return datetime.fromisoformat(latest_iso) if latest_iso else None

    def waiting(self) -> list[PollSegment]:
        """Return the segments that are staged but not yet published, earliest first."""
        pending = []
        for poll_no in range(self._last_poll("stretches").number, 0, -1):
            partition_values = (
                name.removeprefix("stretch=")
                for name in files.children(
                    self.spark, self._folder("stretches", poll_no)
                )
            )
            segments = [
                PollSegment(int(value), poll_no)
                for value in partition_values
                if value.isdigit()
            ]
            unpublished = [
                segment
                for segment in segments
                if not files.is_complete(self.spark, self._delivery(segment))
            ]
            if segments and not unpublished:
                break
            pending += unpublished
        return sorted(pending)

    def publish(self, segment: PollSegment) -> None:
        """Copy a staged segment into the stream's input directory."""
        source_path = (
            f"{self._folder('stretches', segment.poll_no)}/stretch={segment.second}"
        )
        write_without_shuffle(
            self.spark.read.schema(self.table.schema).parquet(source_path),
            self._delivery(segment),
        )

    def publish_nothing(self) -> None:
        """Publish an empty file to trigger a micro-batch."""
        create_empty_df(self.spark, self.table.schema).write.parquet(
            f"{self.root}/inbox/nothing", mode="append"
        )

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined as late. For a rewritten file, this includes rows that were already processed."""
        poll_dirs = files.list_versions(self.spark, f"{self.root}/stretches").values()
        late_paths = [
            path
            for poll_dir in poll_dirs
            if files.exists(self.spark, path := f"{poll_dir}/stretch={_EXCLUDED_BATCH}")
        ]
        reader = self.spark.read.schema(self.table.schema)
        return (
            reader.parquet(*late_paths)
            if late_paths
            else create_empty_df(self.spark, self.table.schema)
        )

    def _stays_in_place(self, path: str, listing_df: DataFrame, n_files: int) -> bool:
        marker_path = f"{self.root}/in_place.json"
        listing_table = StateTable(
            self.spark, f"{self.root}/listings", files.LISTING_SCHEMA
        )
        last_run = (
            files.read_record(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else {"path": path, "run": 0}
        )
        rewritten_df = listing_df.join(
            listing_table.read().subtract(listing_df), "path", "left_semi"
        )
        if last_run["path"] != path or (
            not rewritten_df.isEmpty() if last_run["run"] else n_files < MIN_BATCHES
        ):
            return False
        listing_table.replace(listing_df, last_run["run"])
        files.write_record(
            self.spark, marker_path, {"path": path, "run": last_run["run"] + 1}
        )
        return True

    def _deliver(self, data_dir: str) -> int:
        """Copy the rows of all new files to the inbox at once, and return the files per batch for the latest poll."""
        poll, new_df = self._poll(data_dir, self._last_poll("inbox"))
        poll_dir = self._folder("inbox", poll.number)
        if new_df is not None:
            rows_per_file = (
                new_df.count()
                // (poll.n_deliveries * max(new_df.rdd.getNumPartitions(), 1))
                + 1
            )
            self._record(poll)
            files.claim_output_path(self.spark, poll_dir)
            new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                poll_dir, mode="overwrite"
            )
        n_files = sum(
            name.endswith(".parquet") for name in files.children(self.spark, poll_dir)
        )
        return max(n_files // poll.n_deliveries, 1)

    def _poll(self, data_dir: str, last_poll: Poll) -> tuple[Poll, DataFrame | None]:
        """Return the next poll and the rows of its new files, or ``(last_poll, None)`` if there are no new files."""
        current_files = files.list_data_files(self.spark, self.table.path(data_dir))
        new_files = sorted(set(current_files) - set(map(tuple, last_poll.found)))
        if not new_files:
            return last_poll, None
        poll = Poll(
            last_poll.number + 1,
            current_files,
            self._n_deliveries(sum(file.size for file in new_files)),
        )
        return poll, self.table.read_files(
            self.spark, data_dir, [file.path for file in new_files]
        )

    def _record(self, poll: Poll) -> None:
        files.write_record(
            self.spark, self._folder("polls", poll.number), poll._asdict()
        )

    def _last_poll(self, subdir: str) -> Poll:
        """Return the latest poll whose rows were fully written. An interrupted poll is ignored and retried."""
        poll_dir = files.find_latest_complete_version(
            self.spark, f"{self.root}/{subdir}"
        )
        if poll_dir is None:
            return Poll(0, [], MIN_BATCHES)
        return Poll(
            **files.read_record(
                self.spark, f"{self.root}/polls/{poll_dir.rpartition('/')[2]}"
            )
        )

    def _n_deliveries(self, n_bytes: int) -> int:
        return max(n_bytes // self.batch_bytes + 1, MIN_BATCHES)

    def _delivery(self, segment: PollSegment) -> str:
        return f"{self._folder('inbox', segment.poll_no)}-{segment.second}"

    def _folder(self, subdir: str, poll_no: int) -> str:
        return f"{self.root}/{subdir}/{poll_no:06d}"
