"""Helpers for sizing the Arrow batches sent to Python workers and filtering documents by id."""

from pyspark.sql import DataFrame

from barforge.operators.skew import broadcast_if_small
from barforge.runtime import materialize_with_count

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MB unless a size is already configured, and return ``df`` unchanged.

    Each batch is copied several times off-heap, so Spark's 64 MB default exceeds typical executor memory overhead.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return df


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_df``, using a null-safe anti join.

    The ids are counted first so that a small set can be broadcast, which avoids shuffling the text.
    """
    ids_df, id_count = materialize_with_count(excluded_df.select("doc_id"))
    return docs.join(
        broadcast_if_small(ids_df, id_count),
        docs["doc_id"].eqNullSafe(ids_df["doc_id"]),
        "left_anti",
    )
