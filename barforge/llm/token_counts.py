"""Cached token counting, which avoids encoding a text twice with the same tokenizer.

The cache is an append-only Parquet dataset, partitioned by tokenizer version, that maps content digests to token
counts. Counts are deterministic for a given key, so jobs can share the cache and duplicate entries are
harmless.
"""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.documents import with_small_arrow_batches
from barforge.llm.tokenizing import TokenizerFile
from barforge.operators.skew import broadcast_if_small
from barforge.runtime import materialize, materialize_with_count
from barforge.sources.filesystem import exists

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def verbatim(text: Column) -> Column:
    """Return the text unchanged, which is safe for any tokenizer. Even line endings affect a byte-level one's count."""
    return text


def uncased_words(text: Column) -> Column:
    """Normalize ASCII case and whitespace to increase cache hits. Only for tokenizers that ignore both."""
    return F.translate(
        F.trim(F.regexp_replace(text, r"\s+", " ")), ascii_uppercase, ascii_lowercase
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalize: Callable[[Column], Column] = verbatim,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``was_cached`` flag.

    ``normalize`` is applied before cache lookup and encoding, and must not change a text's token count.
    Null text is treated as empty. Duplicate rows and rows with null ids each produce an output row.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.version}"
    text = F.coalesce("text", F.lit(""))
    n_bytes = F.octet_length(text).cast("bigint")
    contents = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), normalize(text).alias("text")
    )
    contents = contents.withColumn("digest", F.unhex(F.sha2("text", 256)))
    doc_digests = materialize(contents.drop("text"))

    distinct_digests = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    is_miss = F.col("n_tokens").isNull()
    cache_lookup, miss_count = materialize_with_count(
        distinct_digests.join(
            _read_cached_counts(spark, partition_path), "digest", "left"
        ),
        is_miss,
    )
    counts = cache_lookup.filter(~is_miss).select(
        "digest", "n_tokens", F.lit(True).alias("was_cached")
    )
    if miss_count:
        # Select one copy of each uncached text by id, so that a heavily duplicated text does not become a hot key.
        misses = broadcast_if_small(cache_lookup.filter(is_miss), miss_count)
        join_condition = contents["doc_id"].eqNullSafe(misses["doc_id"]) & (
            contents["digest"] == misses["digest"]
        )
        new_counts = materialize(
            _compute_token_counts(
                contents.join(misses, join_condition, "left_semi"), tokenizer
            ).distinct()
        )
        new_counts.write.mode("append").parquet(partition_path)
        counts = counts.unionByName(new_counts.withColumn("was_cached", F.lit(False)))
    return doc_digests.join(counts, "digest").drop("digest")


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    paths = [partition_path] if exists(spark, partition_path) else []
    return (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(*paths)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _compute_token_counts(contents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    load_encoder = tokenizer.share(contents.sparkSession)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder()
        for batch in batches:
            lengths = pa.concat_arrays(
                [ids.value_lengths() for ids in encoder.encode(batch["text"])]
            )
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": lengths.cast(pa.int64())}
            )

    return (
        with_small_arrow_batches(contents)
        .select("digest", "text")
        .mapInArrow(count_batch_tokens, _CACHE_SCHEMA)
    )
