"""Fixtures that provide a small corpus with edge-case rows, as DataFrames and as a data directory."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from barforge.llm.queries import read_table
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sf0.001 tables with edge-case rows and extra columns that collide with operator column names."""
    tmp_dir = tmp_path_factory.mktemp("corpus")
    for table_name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(
            f"{data_root}/sf0.001/{table_name}.parquet"
        ).replace_schema_metadata()
        schema = pa.schema(field.with_nullable(True) for field in table.schema)
        table = pa.Table.from_pylist(table.to_pylist() + rows, schema)
        for column in CLASHING_COLUMNS:
            table = table.append_column(column, pa.repeat("extra", table.num_rows))
        pq.write_table(table, tmp_dir / f"{table_name}.parquet")
    return str(tmp_dir)


@pytest.fixture(scope="session")
def docs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents")
