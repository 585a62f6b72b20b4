"""Named queries for the models and their individual metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from barforge.defaults import LOAD_TIMESTAMP, REPUBLISH_SCOPE
from barforge.functions import indicators
from barforge.functions.rows import alias_columns
from barforge.models import layers
from barforge.models.assertions import NON_NEGATIVE_VOLATILITY, check_models
from barforge.operators.scopes import Scope
from barforge.plans.refresh import (
    build_models,
    expose_views,
    run_model_tests,
    update_snapshot,
)
from barforge.plans.replace import publish_scope
from barforge.plans.warehouse import create_scratch_warehouse
from barforge.quality.audit import get_violating_rows
from barforge.quality.rules import NotNull, UniqueValues
from barforge.schemas import INDICATOR_COLUMNS, BAR_KEY
from barforge.sources.inputs import read_input


def daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the stored snapshot: every bar with its range, return and indicators."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse)
    return warehouse.snapshot.read()


def incremental_snapshot(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = REPUBLISH_SCOPE,
    load_timestamp: datetime = LOAD_TIMESTAMP,
) -> DataFrame:
    """Write the snapshot, republish a scope, and incrementally update only the snapshot rows it can affect."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.snapshot.overwrite(layers.snapshot(warehouse.published.read()))
    publish_scope(warehouse, scope, load_timestamp)
    update_snapshot(warehouse, scope)
    return warehouse.snapshot.read()


def stage_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging model through its catalog view."""
    return spark.table(expose_views(create_scratch_warehouse(spark, data_dir)).staging)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metrics model through its catalog view."""
    return spark.table(expose_views(create_scratch_warehouse(spark, data_dir)).metrics)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot as exposed to SQL users: a catalog table partitioned by ``trade_month``."""
    return spark.table(
        build_models(create_scratch_warehouse(spark, data_dir))["snapshot"]
    )


def volatility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average, volatility, Bollinger Bands and %B for published bars with a full lookback window."""
    return layers.metrics(_published(spark, data_dir))


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three models, run their nineteen tests and warn about any failures."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return run_model_tests(warehouse, build_models(warehouse), "model_tests").report


def model_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fifteen not-null tests without materializing the models."""
    return check_models(_build_model_layers(spark, data_dir), NotNull)


def model_uniqueness_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three series key uniqueness tests without materializing the models."""
    return check_models(_build_model_layers(spark, data_dir), UniqueValues)


def negative_volatility_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric rows with negative volatility. The result should be empty."""
    return get_violating_rows(
        volatility_metrics(spark, data_dir), NON_NEGATIVE_VOLATILITY
    )


def rolling_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close price over each bar and up to 19 preceding bars."""
    return _select_bar_metrics(spark, data_dir, sma_20=layers.rolling_mean())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of close prices over each bar and up to 19 preceding bars."""
    return _select_bar_metrics(spark, data_dir, volatility=layers.rolling_stddev())


def rolling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each bar's trailing window."""
    return _select_bar_metrics(spark, data_dir, window_size=layers.rolling_row_count())


def filter_full_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with a full lookback window, excluding each series' warm-up period."""
    return rolling_count(spark, data_dir).filter(layers.has_full_frame())


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bands two standard deviations above and below the moving average."""
    return volatility_metrics(spark, data_dir).select(
        *BAR_KEY, "upper_band", "lower_band"
    )


def percent_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute %B, the close price's position relative to its bands: 0 at the lower band and 1 at the upper."""
    return volatility_metrics(spark, data_dir).select(
        *BAR_KEY, "close_price", "percent_b"
    )


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-low price range of each published bar."""
    return _select_bar_metrics(spark, data_dir, daily_range=indicators.daily_range())


def daily_return_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-to-close percentage return of each published bar."""
    return _select_bar_metrics(
        spark, data_dir, daily_return_pct=indicators.daily_return_pct()
    )


def series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the single-column key of each published bar."""
    return _select_bar_metrics(spark, data_dir, series_key=indicators.series_key())


def join_bars_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join staged bars to the metrics model. Bars in the warm-up period have null indicators."""
    models = _build_model_layers(spark, data_dir)
    return models["staging"].join(
        models["metrics"].select(*BAR_KEY, *INDICATOR_COLUMNS), list(BAR_KEY), "left"
    )


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "published_bars")


def _select_bar_metrics(
    spark: SparkSession, data_dir: str, **metric_columns: Column
) -> DataFrame:
    return _published(spark, data_dir).select(*BAR_KEY, *alias_columns(metric_columns))


def _build_model_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    bars = _published(spark, data_dir)
    return {
        "staging": layers.staging(bars),
        "metrics": layers.metrics(bars),
        "snapshot": layers.snapshot(bars),
    }
