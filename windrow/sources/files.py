"""Helpers for listings, marker files and small JSON records on any Hadoop file system (local, HDFS, object store)."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

LISTING_SCHEMA = "path string, size bigint, modified_ms bigint"


class DataFile(NamedTuple):
    """Metadata identifying one version of a file. A rewritten file counts as a different file."""

    path: str
    size: int
    modified_ms: int


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files_df(spark: SparkSession, path: str) -> DataFrame:
    """List the files Spark would read for a table, as ``LISTING_SCHEMA`` rows. Large listings run in parallel."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select("path", "length", unix_millis("modificationTime")).toDF(
        *DataFile._fields
    )


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Collect ``list_files_df`` into a list sorted by path."""
    return sorted(DataFile(*row) for row in list_files_df(spark, path).collect())


def list_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Map each version number in a directory to its path, in ascending order."""
    return dict(
        sorted(
            (int(name), f"{path}/{name}")
            for name in children(spark, path)
            if name.isdigit()
        )
    )


def find_latest_complete_version(
    spark: SparkSession, path: str, before: int | None = None
) -> str | None:
    """Return the path of the latest complete version, considering only numbers below ``before`` if given."""
    versions = reversed(list_versions(spark, path).items())
    candidate_paths = (
        version_path
        for version, version_path in versions
        if before is None or version < before
    )
    return next(
        (
            version_path
            for version_path in candidate_paths
            if is_complete(spark, version_path)
        ),
        None,
    )


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark a path as windrow output that reruns may overwrite. Raise ``FileExistsError`` if it exists unmarked."""
    parent, _, name = path.rpartition("/")
    marker_path = f"{parent}/_{name}.windrow"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by windrow and will not be replaced."
            )
        write_record(spark, marker_path, {"output": name})


def write_record(spark: SparkSession, path: str, record: Mapping[str, Any]) -> None:
    """Write a small record, such as a run status, as one line of JSON."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(record, default=str)}\n".encode())
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON record written by ``write_record``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
