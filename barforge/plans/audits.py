"""Standalone audits that run independently of a load and persist their results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.runs import resolve_runs
from barforge.plans.warehouse import Warehouse
from barforge.quality.audit import Verdict, audit_rows, summarize_report
from barforge.quality.rules import Rule
from barforge.quality.run_audits import audit_stored_scopes
from barforge.quality.suites import RAW_SUITE
from barforge.runtime import materialize


def run_table_audit(
    warehouse: Warehouse,
    table: str | DataFrame,
    run_name: str,
    rules: Sequence[Rule] = RAW_SUITE,
) -> Verdict:
    """Audit a whole table and upsert the report under ``run_name``, replacing any earlier report with that name.

    ``table`` is a warehouse table ('raw_bars' or 'published_bars'), a catalog table name, or a DataFrame.
    """
    if isinstance(table, str):
        warehouse_tables = {
            "raw_bars": warehouse.raw,
            "published_bars": warehouse.published,
        }
        table = (
            warehouse_tables[table].read()
            if table in warehouse_tables
            else warehouse.spark.table(table)
        )
    report = materialize(audit_rows(table, rules))
    warehouse.table_audits.upsert(report.withColumn("run_name", F.lit(run_name)))
    return summarize_report(f"Audit {run_name!r}", report)


def run_scope_audits(
    warehouse: Warehouse, load_runs: DataFrame, instruments: DataFrame
) -> None:
    """Audit each run's scope of the current raw table and upsert the results into the audit history as pass 0."""
    report = audit_stored_scopes(
        resolve_runs(load_runs), warehouse.raw.read(), instruments
    )
    warehouse.run_audits.upsert(materialize(report).withColumn("pass_no", F.lit(0)))
