"""Acceptance job: promote each product's full raw history if it is complete and passes the audit."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import first_matching_label, null_to_zero
from barforge.operators.instruments import listed
from barforge.operators.normalize import get_load_timestamp
from barforge.plans.refresh import build_models, run_model_tests
from barforge.plans.replace import publish_windows
from barforge.plans.warehouse import Warehouse
from barforge.quality.audit import Audit
from barforge.quality.coverage import compute_symbol_extents
from barforge.quality.suites import RAW_SUITE
from barforge.runtime import materialize


def audit_products(raw_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each product's raw date range, row count and status: 'missing_symbol', 'audit_failed' or 'published'."""
    audit = Audit(RAW_SUITE, raw_bars.schema)
    audit_counts = audit.add_up(
        listed(audit.tally(raw_bars, ["symbol"]), instruments, "product"), ["product"]
    )
    failure_conditions = {
        "missing_symbol": F.col("lacks_symbol"),
        "audit_failed": audit.failed_rules().isNotNull(),
    }
    return (
        instruments.join(compute_symbol_extents(raw_bars), "symbol", "left")
        .groupBy("product")
        .agg(
            F.bool_or(F.col("raw_rows").isNull()).alias("lacks_symbol"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .join(audit_counts, "product", "left")
        .select(
            "product",
            first_matching_label(failure_conditions, otherwise="published").alias(
                "status"
            ),
            "first_date",
            "last_date",
            audit.row_count.alias("raw_rows"),
        )
    )


def promote_products(
    warehouse: Warehouse, instruments: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Publish the products that pass the audit, build and test the models, and return row counts per product."""
    products = materialize(audit_products(warehouse.raw.read(), instruments))
    product_symbols = instruments.select("symbol", "product").join(products, "product")
    windows = product_symbols.filter(F.col("status") == "published").select(
        "symbol",
        F.col("first_date").alias("start_date"),
        F.col("last_date").alias("end_date"),
        get_load_timestamp(load_time).alias("published_at"),
    )
    publish_windows(warehouse, windows)
    models = build_models(warehouse)
    run_model_tests(warehouse, models, "acceptance")

    published = (
        warehouse.published.read()
        .join(product_symbols, "symbol")
        .filter(F.col("trade_date").between(F.col("first_date"), F.col("last_date")))
    )
    metrics = listed(warehouse.spark.table(models["metrics"]), instruments, "product")
    for name, df in {"published_rows": published, "metric_rows": metrics}.items():
        counts = df.groupBy("product").agg(F.count("*").alias(name))
        products = products.join(counts, "product", "left").withColumn(
            name, null_to_zero(name)
        )
    return products
