"""User-defined rule suites stored as rows of a table."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barforge.functions.rows import first_matching_label
from barforge.quality.audit import audit_rows
from barforge.quality.rules import Between, InSet, NotNull, RowCount, Rule
from barforge.quality.suites import STRUCTURE_SUITE

# Spark disables whole-stage codegen for aggregates with more than 100 columns.
RULES_PER_SCAN = 90


class _InvalidRule(Rule):
    def fits(self, schema: StructType) -> bool:
        return False


def read_rules(rules_df: DataFrame) -> list[Rule]:
    """Parse the rules, naming each by its ``rule_id``. They are configuration, collected to the driver to build expressions."""
    return [_to_rule(row) for row in rules_df.collect()]


def read_suite(rules_df: DataFrame, suite_name: str) -> list[Rule]:
    """Return the distinct rules of one suite, sorted by name so that the order is deterministic."""
    return sorted(
        read_rules(rules_df.filter(F.col("suite") == suite_name).distinct()),
        key=lambda rule: rule.name,
    )


def build_gate_suite(rules_df: DataFrame, suite_name: str) -> list[Rule]:
    """Build a quality gate from the structural rules, with a stored suite as the only value checks. An empty suite always fails."""
    return [
        *STRUCTURE_SUITE,
        *(read_suite(rules_df, suite_name) or [_InvalidRule("suite_has_rules")]),
    ]


def audit_by_rule_table(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each rule's status: 'passed', 'failed', or 'error' for an unknown kind or a missing or incompatible column."""
    # If there are no rules, a placeholder gives the empty result its schema. The join below drops it.
    rules = read_rules(rules_df) or [RowCount("row_count")]
    batch_offsets = range(0, len(rules), RULES_PER_SCAN)
    report_dfs = [
        audit_rows(df, rules[offset : offset + RULES_PER_SCAN])
        for offset in batch_offsets
    ]
    status_conditions = {
        "error": F.col("unexpected_count").isNull(),
        "passed": F.col("success"),
    }
    return (
        rules_df.withColumn("rule_name", F.col("rule_id").cast("string"))
        .join(reduce(DataFrame.unionByName, report_dfs), "rule_name")
        .select(
            "rule_id",
            "suite",
            "row_count",
            "unexpected_count",
            first_matching_label(status_conditions, "failed").alias("status"),
        )
    )


def _to_rule(row: Row) -> Rule:
    name = str(row.rule_id)
    match row.kind:
        case "not_null":
            return NotNull(name, row.target_column)
        case "between":
            return Between(
                name,
                row.target_column,
                _parse_bound(row.min_value),
                _parse_bound(row.max_value),
            )
        case "in_set":
            return InSet(
                name,
                row.target_column,
                [value for value in row.allowed or () if value is not None],
            )
        case _:
            return _InvalidRule(name)


def _parse_bound(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else value
