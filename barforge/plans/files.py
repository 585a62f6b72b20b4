"""Write-audit-publish for vendor files: each file is loaded, audited and published independently.

A file's window spans its symbol's first to last trade date in that file. The result is equivalent to processing the
files sequentially, but each table is written only once: every day is assigned to the latest file that covers it.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import first_matching_label, alias_columns
from barforge.operators.normalize import to_published_rows, to_raw_rows, with_provenance
from barforge.operators.scopes import Scope, inside, get_effective_masks
from barforge.plans.replace import replace_masked_rows
from barforge.plans.warehouse import Warehouse
from barforge.quality.audit import Audit
from barforge.quality.rules import Rule
from barforge.quality.suites import KEY_UNIQUE, RAW_SUITE
from barforge.runtime import materialize, materialize_with_count, side_by_side
from barforge.schemas import RAW_SCHEMA
from barforge.sources.vendor_files import parse_downloads

log = logging.getLogger(__name__)

# Files take effect in this order, regardless of when they are processed.
FILE_ORDER = ("received_at", "file_id")

_PUBLISHED_STATUSES = ("published",)
_LOADED_STATUSES = ("audit_failed", *_PUBLISHED_STATUSES)


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    scope: Scope | None = None,
    rules: Sequence[Rule] = RAW_SUITE,
) -> None:
    """Replace each file's window in the raw table, and in the published table if its bars pass ``rules``.

    Files with malformed values, no bars or duplicate trade dates are not loaded. If ``scope`` is given, only the
    bars within it are considered.

    The file log is written last and records each file's outcome. Files already logged for the same scope are
    skipped, so rerunning completes an interrupted load, and rerunning a finished one never reverts later corrections.
    """
    scope_name = scope.describe() if scope else "all"
    processed_files = warehouse.file_log.read()
    if scope and scope.symbols:
        files = files.filter(F.col("symbol").isin(*scope.symbols))
    files = files.join(
        processed_files.filter(F.col("scope") == scope_name),
        list(FILE_ORDER),
        "left_anti",
    )
    new_files, file_count = materialize_with_count(
        files.select(*FILE_ORDER, "symbol", F.lit(scope_name).alias("scope"))
    )
    if not file_count:
        warehouse.raw.create()
        warehouse.published.create()
        return

    parsed = parse_downloads(files)
    bars = parsed.bars.filter(scope.contains()) if scope else parsed.bars
    bars = materialize(bars.join(new_files.select(*FILE_ORDER), "file_id"))
    audit = Audit(
        [*[rule for rule in rules if rule != KEY_UNIQUE], KEY_UNIQUE], RAW_SCHEMA
    )
    outcomes, unpublished_count = materialize_with_count(
        _audit_files(audit, new_files, bars, parsed.rejected),
        ~_has_status(_PUBLISHED_STATUSES),
    )
    if unpublished_count:
        log.warning(
            "%d files publish nothing; %s will say why.",
            unpublished_count,
            warehouse.file_log.location,
        )

    def resolve_overlaps(statuses: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        masks = materialize(
            get_effective_masks(
                outcomes.filter(_has_status(statuses)),
                processed_files.filter(_has_status(statuses)),
                FILE_ORDER,
            )
        )
        return masks, inside(bars, masks, also_on=FILE_ORDER)

    def write_raw() -> None:
        masks, rows = resolve_overlaps(_LOADED_STATUSES)
        replace_masked_rows(
            warehouse.raw, masks, to_raw_rows(rows, F.col("received_at"))
        )

    report = audit.report(
        outcomes.filter(_has_status(_LOADED_STATUSES)), *FILE_ORDER, "scope"
    )
    (masks, rows), *_ = side_by_side(
        warehouse.spark,
        partial(resolve_overlaps, _PUBLISHED_STATUSES),
        write_raw,
        partial(warehouse.file_audits.upsert, report),
    )
    replace_masked_rows(
        warehouse.published,
        masks,
        to_published_rows(with_provenance(rows), F.col("received_at")),
    )
    warehouse.file_log.upsert(outcomes)


def get_unpublished_files(warehouse: Warehouse) -> DataFrame:
    """Return the files that were not published, each with its ``status`` and ``reason``."""
    return warehouse.file_log.read().filter(~_has_status(_PUBLISHED_STATUSES))


def _has_status(statuses: Sequence[str]) -> Column:
    return F.col("status").isin(*statuses)


def _audit_files(
    audit: Audit, new_files: DataFrame, bars: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return one row per file with its window, audit counts, ``status`` and failure ``reason``, if any."""
    trade_date = F.col("trade_date")
    rows = with_provenance(bars).withColumn("ingested_at", F.col("received_at"))
    window_bounds = alias_columns(
        {"start_date": F.min(trade_date), "end_date": F.max(trade_date)}
    )
    audit_counts = audit.add_up(
        audit.counts(rows, ["file_id", "trade_date"]), ["file_id"], *window_bounds
    )
    failure_reasons = {
        "rejected": F.concat(
            F.lit("Line "),
            "line_no",
            F.lit(" holds a value that is no number: "),
            "junk_value",
        ),
        "empty": F.when(audit.row_count == 0, "No dated bar could be read."),
        "load_failed": F.when(
            ~audit.succeeds(KEY_UNIQUE), "The file holds a trade date twice."
        ),
        "audit_failed": F.concat(F.lit("Failed rules: "), audit.failed_rules()),
    }
    status = first_matching_label(
        {name: reason.isNotNull() for name, reason in failure_reasons.items()},
        otherwise="published",
    )
    return (
        new_files.join(audit_counts, "file_id", "left")
        .join(rejected.drop("symbol"), "file_id", "left")
        .withColumns(
            {"status": status, "reason": F.coalesce(*failure_reasons.values())}
        )
        .withColumn(
            "loaded_rows",
            F.when(_has_status(_LOADED_STATUSES), audit.row_count).otherwise(0),
        )
    )
