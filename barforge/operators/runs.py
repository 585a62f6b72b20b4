"""Resolve load requests into the symbols and date windows of each run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.dates import parse_trimmed_date, utc_date
from barforge.functions.rows import first_matching_label

# Runs take effect in this order, regardless of when they are processed.
RUN_ORDER = ("triggered_at", "run_id")


def resolve_runs(load_runs: DataFrame) -> DataFrame:
    """Resolve each run's inclusive date window, distinct symbols and ``status``.

    Manual overrides take precedence over the scheduler's interval, and a single override sets both bounds.
    The interval end is exclusive. A missing bound defaults to the day before the run was triggered. Only runs
    with status 'ok' can be loaded; the other statuses are 'bad_date', 'reversed' and 'no_symbols'.
    """
    start_text = F.col("start_override")
    end_text = F.col("end_override")
    parsed_runs = load_runs.withColumns(
        {
            "typed_start": parse_trimmed_date(start_text),
            "typed_end": parse_trimmed_date(end_text),
        }
    )
    start = F.col("typed_start")
    end = F.col("typed_end")
    overrides_valid = (start_text.isNull() | start.isNotNull()) & (
        end_text.isNull() | end.isNotNull()
    )
    default_date = F.date_sub(utc_date(F.col("triggered_at")), 1)
    start_date = F.coalesce(start, end, utc_date(F.col("interval_start")), default_date)
    end_date = F.coalesce(
        end, start, F.date_sub(utc_date(F.col("interval_end")), 1), default_date
    )
    failure_conditions = {
        "bad_date": F.col("start_date").isNull(),
        "reversed": F.col("end_date") < F.col("start_date"),
        "no_symbols": F.size("symbols") == 0,
    }
    return parsed_runs.select(
        "run_id",
        "desk",
        "triggered_at",
        F.when(overrides_valid, start_date).alias("start_date"),
        F.when(overrides_valid, end_date).alias("end_date"),
        F.array_distinct(F.array_compact(F.coalesce("symbols", F.array()))).alias(
            "symbols"
        ),
    ).withColumn("status", first_matching_label(failure_conditions, otherwise="ok"))


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Return the resolved runs that can be loaded."""
    return runs.filter(F.col("status") == "ok")


def filter_manual_runs(load_runs: DataFrame) -> DataFrame:
    """Return the manual runs, identified by a start or end date override."""
    return load_runs.filter(
        F.col("start_override").isNotNull() | F.col("end_override").isNotNull()
    )


def build_run_windows(runs: DataFrame) -> DataFrame:
    """Explode resolved runs into a window table with one row per valid run and symbol."""
    return filter_valid_runs(runs).select(
        *RUN_ORDER, F.explode("symbols").alias("symbol"), "start_date", "end_date"
    )


def compute_desk_scopes(runs: DataFrame) -> DataFrame:
    """Return one scope per desk and UTC day, covering all of its valid runs."""
    # Each run has exactly one row at position 0, so one aggregation can both count runs and collect symbols.
    return (
        filter_valid_runs(runs)
        .select(
            F.coalesce("desk", F.lit("unknown")).alias("desk"),
            utc_date(F.col("triggered_at")).alias("run_date"),
            "start_date",
            "end_date",
            F.posexplode("symbols").alias("position", "symbol"),
        )
        .groupBy("desk", "run_date")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.count_if(F.col("position") == 0).alias("runs"),
            F.sort_array(F.collect_set("symbol")).alias("symbols"),
        )
    )


def merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each symbol's overlapping or adjacent windows, counting the ``runs`` and requested days.

    Windows are pre-aggregated by start date, so the gaps-and-islands step sees at most one row per symbol and day.
    """
    aggregates = [
        F.max("end_date").alias("end_date"),
        F.sum("runs").alias("runs"),
        F.sum("requested_days").alias("requested_days"),
    ]
    start_date_window = Window.partitionBy("symbol").orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        start_date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumns(
            {
                "runs": F.lit(1),
                "requested_days": F.datediff("end_date", "start_date") + 1,
            }
        )
        .groupBy("symbol", "start_date")
        .agg(*aggregates)
        .withColumn("follows_gap", F.datediff("start_date", previous_max_end) > 1)
        .withColumn("stretch", F.count_if("follows_gap").over(start_date_window))
        .groupBy("symbol", "stretch")
        .agg(F.min("start_date").alias("start_date"), *aggregates)
        .drop("stretch")
    )
