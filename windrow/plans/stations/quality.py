"""Quality control jobs for the station archive. Limits come from ``qc_limits.toml`` unless another file is given."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from windrow.config import settings
from windrow.functions.times import DAY
from windrow.operators import quality, reports
from windrow.operators.reports import REPORT_KEY
from windrow.sources.stores import write_by_date, write_table
from windrow.sources.tables import STATION_OBS
from windrow.workspace import resolve_output_root

SCORED_VARIABLES = ("temperature", "dewpoint", "wind_speed", "pressure")


def station_qc_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limits_file: str | None = None,
    piece_seconds: int = DAY,
) -> DataFrame:
    """Run the step check, the minimum check and linear gap filling on every station series.

    Returns one row per report and variable. Writes the reports to ``checked``, partitioned by date, and the number of
    flagged and filled values per variable to ``counts``. A station's reports in the same ``piece_seconds`` time bucket
    are processed by one task.
    """
    root = resolve_output_root(spark, output_dir, "station_qc_run")
    limits = settings.qc_limits(limits_file)
    checked_df = quality.check_and_fill(
        _read_metric_reports(spark, data_dir, limits, piece_seconds), limits
    )
    stored_df = write_by_date(checked_df, f"{root}/checked", "valid_ts", REPORT_KEY)
    write_table(quality.count_flags(stored_df, "variable"), f"{root}/counts")
    return quality.unpivot_variables(stored_df)


def station_step_check(
    spark: SparkSession, data_dir: str, *, limits_file: str | None = None
) -> DataFrame:
    """Check each station series for temporal consistency and list the timestamps that fail the step check."""
    limits = settings.qc_limits(limits_file)
    return quality.check_consistency(
        _read_metric_reports(spark, data_dir, limits), limits
    )


def station_spike_repair(
    spark: SparkSession, data_dir: str, *, limits_file: str | None = None
) -> DataFrame:
    """Replace flagged and missing values in each station series by interpolating over time."""
    limits = settings.qc_limits(limits_file)
    return quality.repair_values(_read_metric_reports(spark, data_dir, limits), limits)


def qc_pass_rates(
    spark: SparkSession, data_dir: str, *, limits_file: str | None = None
) -> DataFrame:
    """Report each station's daily pass rate and alert level to help identify failing sensors."""
    limits = settings.qc_limits(limits_file)
    return quality.compute_pass_rates(
        _read_metric_reports(spark, data_dir, limits), limits
    )


def station_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous values relative to each station's baseline, using a score that is robust to outliers."""
    latest_reports = reports.get_latest_reports(
        STATION_OBS.read(spark, data_dir), SCORED_VARIABLES
    )
    return quality.find_robust_outliers(latest_reports, SCORED_VARIABLES)


def _read_metric_reports(
    spark: SparkSession,
    data_dir: str,
    variables: Iterable[str],
    bucket_seconds: int = DAY,
) -> DataFrame:
    observations = STATION_OBS.read(spark, data_dir)
    available_variables = [name for name in variables if name in observations.columns]
    return reports.to_metric(
        quality.deduplicate_and_partition(
            observations, available_variables, bucket_seconds
        ),
        available_variables,
    )
