"""Queries that run each operator on a full table in a data directory, with production settings and compact output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import credentials, personal_data
from barforge.llm.decontamination import find_contamination
from barforge.llm.embeddings import find_near_duplicate_vectors
from barforge.llm.language import fit_language_model, identify_languages
from barforge.llm.packing import pack_documents
from barforge.llm.simhash import find_near_duplicates
from barforge.llm.site_templates import extract_main_text
from barforge.llm.spans import Detector
from barforge.llm.token_counts import count_tokens
from barforge.llm.tokenizing import TokenizerFile
from barforge.llm.toxicity import fit_toxicity_model, score_toxicity
from barforge.runtime import new_scratch_path
from barforge.sources.inputs import input_path

TOXICITY_THRESHOLD = 0.3
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table_name))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, which is excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.read(PACKING_TOKENIZER),
        END_ID,
    )
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items, and a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.array_distinct("matches.item_id"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans: emails, IPs, card and phone numbers, and identifiers in similar contexts."""
    return _build_span_report(
        personal_data.find_personal_data(read_table(spark, data_dir, "documents")),
        personal_data.PII_DETECTORS,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of near duplicates with the same label, and the representative kept for its group."""
    groups_df = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets and multi-part credentials in each document."""
    return _build_span_report(
        credentials.find_secrets(read_table(spark, data_dir, "documents")),
        credentials.STRONG_DETECTORS,
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts. Without a ``cache_dir``, the cache starts empty."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.read(COUNTING_TOKENIZER)
    counts_df = count_tokens(
        docs, tokenizer, cache_dir or new_scratch_path(spark, "token-counts")
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _build_span_report(spans_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return counts and a digest of the detectors' spans, plus all spans as text, sorted by start then detector order."""
    kinds = [detector.kind for detector in detectors]

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            rank = F.coalesce(
                F.nullif(F.array_position(F.lit(kinds), span["kind"]), F.lit(0)),
                F.lit(len(kinds) + 1),
            )
            entry = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(
                span["start"].alias("start"), rank.alias("rank"), entry.alias("entry")
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["entry"], ","
        )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
