"""Spark catalog registration for stored bar tables and their views.

Each table is exposed as a view over a *build*: an external table over the directories of one table version. A new
build is fully registered under its own name before the view switches to it atomically, so readers never see a mix
of two versions. This module only changes catalog metadata and never modifies data files.
"""

import hashlib

from pyspark.sql import SparkSession

from barforge.sources.filesystem import qualify_path
from barforge.sources.tables import StoredTable, TableVersion, get_partition_month


def _to_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _build_location_clause(spark: SparkSession, location: str) -> str:
    return f"LOCATION {_to_sql_literal(qualify_path(spark, location))}"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} {_build_location_clause(spark, location)}"
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or alter it if it exists. ``CREATE OR REPLACE`` would drop the view first."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def register_table(name: str, table: StoredTable) -> str:
    """Expose a bar table's current version as the view ``name``, with ``trade_month`` for partition pruning."""
    spark, version = table.spark, table.current()
    version_hash = hashlib.sha256(
        repr((table.location, table.initial, version)).encode()
    ).hexdigest()[:8]
    build_name = f"{name}__{version.number:08d}_{version_hash}"
    month_expr = _register_build(build_name, table, version)
    create_view(
        spark,
        name,
        f"SELECT {', '.join(table.schema.names)}, {month_expr} AS trade_month FROM {build_name}",
    )
    if version.number > 1:
        _drop_old_builds(spark, name, build_name)
    return name


def follow_table(name: str, table: StoredTable) -> None:
    """Point the view ``name`` at the table's latest version, if the view exists in the catalog."""
    if table.spark.catalog.tableExists(name):
        register_table(name, table)


def _register_build(build_name: str, table: StoredTable, version: TableVersion) -> str:
    """Register the build, or resume an interrupted registration, and return the SQL expression for its month."""
    spark = table.spark
    columns_ddl = table.schema.toDDL()
    if table.initial and not version.number:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {build_name} ({columns_ddl}) USING parquet {_build_location_clause(spark, table.initial)}"
        )
        return "trunc(trade_date, 'month')"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {build_name} ({columns_ddl}, trade_month DATE, folder_no INT) USING parquet "
        f"PARTITIONED BY (trade_month, folder_no) {_build_location_clause(spark, table.path('data'))}"
    )
    root = qualify_path(spark, table.location)
    partition_paths = [
        (get_partition_month(name), path)
        for name, paths in version.folders.items()
        for path in paths
    ]
    partition_specs = [
        f"PARTITION (trade_month = '{month}', folder_no = {folder_no}) LOCATION "
        + _to_sql_literal(f"{root}/{path}")
        for folder_no, (month, path) in enumerate(partition_paths)
    ]
    if partition_specs:
        spark.sql(
            f"ALTER TABLE {build_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    return "trade_month"


def _drop_old_builds(spark: SparkSession, name: str, current_build: str) -> None:
    """Drop previous builds from the catalog, except the most recent one, which running queries may still use."""
    namespace, _, view_name = name.rpartition(".")
    table_rows = spark.sql(
        f"SHOW TABLES IN {namespace} LIKE '{view_name}__*'"
    ).collect()
    builds = sorted(
        f"{namespace}.{row.tableName}".lower()
        for row in table_rows
        if not row.isTemporary
    )
    for build in [build for build in builds if build != current_build.lower()][:-1]:
        if spark.catalog.getTable(build).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {build}")
