"""Evaluate a rule suite on a whole table, or on many groups of its rows at once."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barforge.functions.rows import alias_columns, null_to_zero, explode_records
from barforge.quality.rules import RowRule, Rule, UniqueKey

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when an audit or a set of model tests fails."""

    def __init__(self, subject: str, failed_checks: Sequence[str]):
        super().__init__(f"{subject} failed: {', '.join(failed_checks)}")
        self.failed = tuple(failed_checks)


@dataclass(frozen=True)
class Verdict:
    """A full audit report and the names of its failed checks."""

    subject: str
    report: DataFrame
    failed: Sequence[str]

    def raise_for_failure(self) -> None:
        if self.failed:
            raise QualityError(self.subject, self.failed)


class Audit:
    """A rule suite bound to the schema of the table it validates.

    Auditing has two steps. ``tally`` counts rows and violations per group, and ``report`` turns those counts into
    pass/fail results. The counts are additive, so overlapping slices can share a single scan of the table.
    """

    def __init__(self, rules: Sequence[Rule], schema: StructType):
        if len({rule.name for rule in rules}) < len(rules):
            raise ValueError("The rules of a suite need different names.")
        self.rules = tuple(rules)
        self.schema = schema
        self._counting = [
            rule
            for rule in rules
            if isinstance(rule, RowRule | UniqueKey) and rule.fits(schema)
        ]
        self._counters = {
            rule.name: f"offenders_{index}" for index, rule in enumerate(self._counting)
        }
        # Row count of an aggregated group. A group with no match in an outer join is treated as empty.
        self.row_count = null_to_zero("row_count")

    def tally(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count rows and violations per group. Row rules share one scan; only uniqueness rules shuffle, and only their keys."""
        return self.add_up(self.counts(df, by), by)

    def counts(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return partial counts before aggregation: one row per input row and one per duplicate key."""
        violation_flags = {
            self._counters[rule.name]: rule.offends(self.schema).cast("bigint")
            for rule in self._counting
            if isinstance(rule, RowRule)
        }
        counts_df = df.select(*by, *alias_columns({"row_count": 1, **violation_flags}))
        for rule in self._counting:
            if isinstance(rule, UniqueKey):
                duplicates_df = (
                    df.groupBy(*dict.fromkeys([*by, *rule.columns]))
                    .count()
                    .filter(F.col("count") > 1)
                )
                violation_count = rule.offenders(F.col("count")).alias(
                    self._counters[rule.name]
                )
                counts_df = counts_df.unionByName(
                    duplicates_df.select(*by, violation_count), allowMissingColumns=True
                )
        return counts_df

    def marks(self) -> dict[str, Column]:
        """Map each count column to the condition under which a row increments it, assuming no duplicate keys."""
        violation_conditions = {
            self._counters[rule.name]: (
                rule.offends(self.schema) if isinstance(rule, RowRule) else F.lit(False)
            )
            for rule in self._counting
        }
        return {"row_count": F.lit(True), **violation_conditions}

    def add_up(
        self, counts_df: DataFrame, by: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Sum the counts per group, computing ``extra_aggs`` in the same aggregation."""
        count_columns = ["row_count", *self._counters.values()]
        return counts_df.groupBy(*by).agg(
            *[F.sum(name).alias(name) for name in count_columns], *extra_aggs
        )

    def offenders(self, rule: Rule) -> Column:
        """Return a rule's violation count for an aggregated group, or null if the rule has no count column."""
        count_column = self._counters.get(rule.name)
        return (
            null_to_zero(count_column) if count_column else F.lit(None).cast("bigint")
        )

    def succeeds(self, rule: Rule) -> Column:
        if not rule.fits(self.schema):
            return F.lit(False)
        return rule.succeeds(self.schema, self.row_count, self.offenders(rule))

    def failed_rules(self) -> Column:
        """Return the comma-separated names of the rules an aggregated group fails, or null if all pass."""
        failed_names = F.concat_ws(
            ",", *[F.when(~self.succeeds(rule), rule.name) for rule in self.rules]
        )
        return F.nullif(failed_names, F.lit(""))

    def report(
        self, counts_df: DataFrame, *passthrough_columns: Column | str
    ) -> DataFrame:
        """Return one result row per aggregated group and rule."""
        rule_results = (
            {
                "rule_name": rule.name,
                "row_count": self.row_count,
                "unexpected_count": self.offenders(rule),
                "success": self.succeeds(rule),
            }
            for rule in self.rules
        )
        return counts_df.select(*passthrough_columns, explode_records(rule_results))


def audit_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    schema: StructType | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one result per rule and group. Pass the table's original ``schema`` if ``df`` has helper columns."""
    audit = Audit(rules, schema or df.schema)
    return audit.report(audit.tally(df, by), *by)


def get_violating_rows(df: DataFrame, rule: RowRule) -> DataFrame:
    """Return the rows that violate a row-level rule."""
    return df.filter(rule.offends(df.schema))


def summarize_report(
    subject: str, report_df: DataFrame, name_column: Column | str = "rule_name"
) -> Verdict:
    """Collect a stored report's failed checks (at most one per rule in its suite) and log a warning if there are any."""
    failed_checks = sorted(
        check_name
        for (check_name,) in report_df.filter(~F.col("success"))
        .select(name_column)
        .collect()
    )
    if failed_checks:
        log.warning("%s failed: %s", subject, ", ".join(failed_checks))
    return Verdict(subject, report_df, failed_checks)
