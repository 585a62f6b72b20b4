"""Data quality rule suites that raw bars must pass before they are published."""

from barforge.quality.rules import (
    Between,
    ColumnSet,
    ForbiddenCondition,
    NotNull,
    RowCount,
    Rule,
    UniqueKey,
)
from barforge.schemas import BAR_KEY, MIN_CLOSE, RAW_SCHEMA

KEY_UNIQUE = UniqueKey("key_unique", BAR_KEY)

RAW_SUITE = (
    ColumnSet("column_set", tuple(RAW_SCHEMA.names)),
    RowCount("row_count"),
    NotNull("symbol_not_null", "symbol"),
    NotNull("trade_date_not_null", "trade_date"),
    NotNull("close_not_null", "close_price"),
    NotNull("payload_not_null", "raw_payload"),
    Between("close_min", "close_price", minimum=MIN_CLOSE),
    Between("volume_min", "volume", minimum=0),
    KEY_UNIQUE,
)

# The allowed symbol set can be too large for an IN list, so an upstream join sets the ``is_listed`` flag.
SYMBOL_IN_SET = ForbiddenCondition(
    "symbol_in_set", "symbol IS NOT NULL AND NOT is_listed"
)

SCOPE_SUITE = (*RAW_SUITE, SYMBOL_IN_SET)

_VALUE_RULE_NAMES = ("close_not_null", "close_min", "volume_min")
# Rules that can still fail after bars are typed and deduplicated by key.
VALUE_SUITE = tuple(
    rule for rule in RAW_SUITE if rule.name in ("row_count", *_VALUE_RULE_NAMES)
)
# Rules that apply to a run regardless of which prices and volumes its users accept.
STRUCTURE_SUITE = tuple(
    rule for rule in SCOPE_SUITE if rule.name not in _VALUE_RULE_NAMES
)


def get_raw_rules(rule_type: type[Rule]) -> list[Rule]:
    """Return the rules of the given type from ``RAW_SUITE``."""
    return [rule for rule in RAW_SUITE if isinstance(rule, rule_type)]
