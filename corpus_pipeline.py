"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.credentials import redact_secrets
from barforge.llm.decontamination import remove_contaminated
from barforge.llm.language import fit_language_model, filter_by_language
from barforge.llm.packing import pack_documents
from barforge.llm.queries import END_ID, PACKING_TOKENIZER, held_out, read_table
from barforge.llm.simhash import drop_near_duplicates
from barforge.llm.spans import REDACTED
from barforge.llm.tokenizing import TokenizerFile
from barforge.runtime import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus languages, regardless of their ``lang`` label.

    Documents whose text is null or contains no letters are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs.filter(~held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null or empty texts and uncontaminated duplicates are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Other rows are unchanged; none are dropped."""
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token IDs, their checksum and its position.

    A null text yields only the end token.
    """
    return pack_documents(
        docs, TokenizerFile.read(PACKING_TOKENIZER), END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
