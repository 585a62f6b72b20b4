"""Spark session setup and shared scratch storage for jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barforge.sources.filesystem import qualify_path, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Call-site capture and per-session class loaders add fixed overhead to every expression and stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # A single load overflows the default codegen cache, so a stream would recompile its classes every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_work_dir: ContextVar[str | None] = ContextVar("work_folder", default=None)


def build_session(
    master: str | None = None, configs: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("barforge").config(
        map={**_SESSION_DEFAULTS, **(configs or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barforge-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_work_dir.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit. DataFrames backed by it must not outlive the block."""
    with temporary_folder(spark, get_scratch_root(spark)) as temp_dir:
        token = _work_dir.set(temp_dir)
        try:
            yield
        finally:
            _work_dir.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, this lets downstream plans prune columns and choose join strategies from the actual size.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Materialize ``df`` as a bucketed table so that joins and aggregations on ``keys`` avoid another shuffle.

    The input should already be partitioned to match the buckets; otherwise each task writes one file per bucket.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name,
        path=qualify_path(spark, new_scratch_path(spark, "rows")),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it leaves the data files in place.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with global aggregates observed during the write, avoiding an extra job."""
    observation = Observation()
    metric_names = [f"figure_{i}" for i in range(len(aggregates))]
    materialized_df = materialize(
        df.observe(
            observation,
            *[agg.alias(name) for agg, name in zip(aggregates, metric_names)],
        )
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in metric_names]


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, counting only rows that match ``condition`` if given."""
    materialized_df, (count,) = materialize_with_metrics(
        df, F.count("*") if condition is None else F.count_if(condition)
    )
    return materialized_df, count


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to improve executor utilization.

    Returns the results in step order. Waits for all steps to finish before raising the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
