"""Dataset dependency graph and version-level lineage, derived from lineage events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import explode_records
from barforge.monitoring.tasks import (
    ATTEMPT_KEY,
    get_attempt_outcomes,
    get_attempt_times,
)
from barforge.operators.graphs import (
    compute_degrees,
    compute_topological_levels,
    compute_shortest_paths,
)
from barforge.operators.skew import assign_range_slices, with_running_count
from barforge.runtime import materialize


def build_dataset_edges(events: DataFrame) -> DataFrame:
    """Build an edge from each input to each output of every successful task, excluding self-loops."""
    return materialize(
        events.filter(F.col("event_type") == "success")
        .select(F.explode("inputs").alias("parent"), "outputs")
        .select("parent", F.explode("outputs").alias("child"))
        .filter(F.col("parent") != F.col("child"))
        .distinct()
    )


def compute_downstream_impact(events: DataFrame) -> DataFrame:
    """Return all datasets downstream of each root dataset (one with no parents), with their distance in hops."""
    edges = build_dataset_edges(events)
    degrees = materialize(compute_degrees(edges))
    roots = degrees.filter(F.col("parents") == 0).select(F.col("node").alias("origin"))
    return (
        compute_shortest_paths(edges, roots)
        .join(degrees, "node")
        .select(
            "origin",
            F.col("node").alias("dataset"),
            "hops",
            (F.col("children") == 0).alias("is_leaf"),
        )
    )


def compute_rebuild_order(events: DataFrame) -> DataFrame:
    """Assign each dataset a topological level (``wave``) after all its parents, flagging those blocked by a cycle."""
    return compute_topological_levels(build_dataset_edges(events)).select(
        F.col("node").alias("dataset"),
        "wave",
        F.col("wave").isNull().alias("blocked"),
        "parents",
    )


def build_version_lineage(task_events: DataFrame) -> DataFrame:
    """Return one row per dataset version and input it was derived from.

    Each successful attempt creates a new version of each of its outputs. Versions are numbered from 1 by
    ``written_at``, with ties broken by the attempt key. ``input_version`` is the latest version written before both
    the start and end of the attempt, or null if there is none. ``superseded`` is true if the input has been written
    since. Versions with no inputs produce no rows.

    A dataset's reads and writes are ordered on one timeline, where a running count of writes gives both version
    numbers. The count is computed in range slices to handle skew, since one feed may be read by every workflow.
    """
    order_cols = ("at", "is_write", *ATTEMPT_KEY)
    timeline = assign_range_slices(
        materialize(_get_dataset_accesses(task_events)), ["dataset"], order_cols
    )
    versioned_accesses = materialize(
        with_running_count(timeline, ["dataset"], order_cols, F.col("is_write"))
    )
    version_no = F.nullif("so_far", F.lit(0)).cast("int")
    output_versions = versioned_accesses.filter("is_write").select(
        *ATTEMPT_KEY,
        "dataset",
        version_no.alias("version_no"),
        F.col("at").alias("written_at"),
    )
    input_versions = versioned_accesses.filter("NOT is_write").select(
        *ATTEMPT_KEY,
        F.col("dataset").alias("input_dataset"),
        version_no.alias("input_version"),
        (F.col("so_far") < F.col("in_all")).alias("superseded"),
    )
    return output_versions.join(input_versions, list(ATTEMPT_KEY)).select(
        "dataset",
        "version_no",
        "input_dataset",
        "input_version",
        "superseded",
        "written_at",
        *ATTEMPT_KEY,
    )


def _get_dataset_accesses(task_events: DataFrame) -> DataFrame:
    """Return each ``dataset`` read or written by a successful attempt, with the access time in ``at``."""
    successful_attempts = get_attempt_outcomes(get_attempt_times(task_events)).filter(
        F.col("outcome") == "success"
    )
    access_records = [
        {"is_write": False, "names": F.col("inputs")},
        {"is_write": True, "names": F.col("outputs")},
    ]
    accessed_at = F.when(F.col("is_write"), F.col("ended_at")).otherwise(
        F.least("started_at", "ended_at")
    )
    return (
        task_events.filter(F.col("event_type") == "success")
        .select(*ATTEMPT_KEY, explode_records(access_records))
        .select(
            *ATTEMPT_KEY,
            "is_write",
            F.explode(F.array_compact("names")).alias("dataset"),
        )
        .distinct()
        .join(successful_attempts, list(ATTEMPT_KEY))
        .select("dataset", accessed_at.alias("at"), "is_write", *ATTEMPT_KEY)
    )
