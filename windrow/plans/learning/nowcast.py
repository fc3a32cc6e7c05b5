"""Radar precipitation nowcasting for lead times of up to one hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from windrow.functions.times import MINUTE, seconds
from windrow.models import echo_nowcast
from windrow.models.training import MAX_TRAINING_ROWS, middle_time
from windrow.sources.stores import write_by_date, write_table
from windrow.sources.tables import RADAR_RAYS, SATELLITE_TILES
from windrow.workspace import materialize, resolve_output_root


def radar_echo_nowcast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict the probability of a rain echo in 30 and 60 minutes for every cell with radar coverage.

    Trains the ``model`` on the earlier half of the 30-minute slots, using only labels observed within that half, and
    scores the later half with the saved model. With ``model_dir``, skips training and scores all slots. Falls back to
    a persistence forecast if there are no labelled training examples. Writes the result to ``nowcasts``, partitioned
    by date, and the evaluation metrics per lead time to ``scores``.
    """
    root = resolve_output_root(spark, output_dir, "radar_echo_nowcast")
    rays = RADAR_RAYS.read(spark, data_dir)
    tiles = SATELLITE_TILES.read(spark, data_dir)
    coverage = materialize(echo_nowcast.aggregate_coverage(rays, tiles))
    examples = materialize(echo_nowcast.build_examples(coverage))
    if model_dir is None and (split_ts := middle_time(coverage, "slot_ts")) is not None:
        label_ts = col("slot_ts") + seconds(col("lead_minutes") * MINUTE)
        train_df = examples.where(isnotnull("echo_later") & (label_ts <= split_ts))
        examples = examples.where(col("slot_ts") > split_ts)
        if not train_df.isEmpty():
            model_dir = f"{root}/model"
            echo_nowcast.train(train_df, model_dir, max_training_rows)

    persistence_forecast = examples.withColumn(
        "probability", col("echo_now").cast("double")
    )
    predictions = (
        echo_nowcast.predict(examples, model_dir) if model_dir else persistence_forecast
    )
    nowcasts = predictions.select(
        *echo_nowcast.SLOT_CELL_KEY,
        "lead_minutes",
        "echo_now",
        "echo_later",
        "probability",
    )
    stored_df = write_by_date(
        nowcasts, f"{root}/nowcasts", "slot_ts", echo_nowcast.SLOT_CELL_KEY
    )
    write_table(echo_nowcast.scores(stored_df), f"{root}/scores")
    return stored_df
