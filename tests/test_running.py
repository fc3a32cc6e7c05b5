"""Tests for the CLI and the shared workspace utilities."""

import re
from types import SimpleNamespace

import pytest

from tests.builders import at, listed, nexrad_path
from tests.comparing import rows
from windrow import cli, registry, workspace
from windrow.sources.tables import FILE_LISTING


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(registry.jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_options_to_job(spark, data, out):
    data.put(FILE_LISTING, [listed(nexrad_path(at(hour))) for hour in range(3)])
    cli.main(
        [
            "run",
            "radar_latest_files",
            "--data-dir",
            data.path,
            "--option",
            "per_station=2",
            "--result",
            out,
        ]
    )
    assert rows(spark.read.parquet(out), "scan_ts") == [(at(1),), (at(2),)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["describe", "nothing"], "no job named nothing"),
        (
            ["run", "storage_usage", "--data-dir", "x", "--output-dir", "y"],
            "does not take output_dir",
        ),
        (
            ["run", "storage_usage", "--data-dir", "x", "--option", "y"],
            "expected NAME=VALUE",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_broadcast_if_small_respects_row_limit(spark):
    df = spark.range(5)
    assert workspace.broadcast_if_small(df, limit=4) is df
    assert rows(workspace.broadcast_if_small(df, limit=5)) == rows(df)
