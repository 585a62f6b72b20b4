"""The nineteen data quality tests for the built models."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.indicators import series_key
from barforge.quality.audit import audit_rows
from barforge.quality.rules import ForbiddenCondition, NotNull, Rule, UniqueValues
from barforge.schemas import BAR_KEY


def _not_null_rules(*columns: str) -> list[Rule]:
    return [
        NotNull(f"not_null:{name}", name, nan_is_null=False)
        for name in (*BAR_KEY, "close_price", *columns)
    ]


# Each test is a rule named "<test_name>:<target>".
_UNIQUE_SERIES_KEY = UniqueValues("unique:series_key", ("series_key",))
NON_NEGATIVE_VOLATILITY = ForbiddenCondition(
    "non_negative:volatility", "volatility < 0"
)

MODEL_TESTS = {
    "staging": [*_not_null_rules("data_source", "published_at"), _UNIQUE_SERIES_KEY],
    "metrics": [
        *_not_null_rules("sma_20", "volatility", "upper_band", "lower_band"),
        _UNIQUE_SERIES_KEY,
        NON_NEGATIVE_VOLATILITY,
    ],
    "snapshot": [*_not_null_rules(), _UNIQUE_SERIES_KEY],
}


def check_models(
    models: Mapping[str, DataFrame], rule_type: type[Rule] = Rule
) -> DataFrame:
    """Run the tests for the given models, optionally filtered by ``rule_type``, and return one row per test."""
    reports = [
        audit_rows(
            df.withColumn("series_key", series_key()),
            [rule for rule in MODEL_TESTS[model] if isinstance(rule, rule_type)],
        ).withColumn("model", F.lit(model))
        for model, df in models.items()
    ]
    return reduce(DataFrame.unionByName, reports).select(
        "model",
        F.substring_index("rule_name", ":", 1).alias("test_name"),
        F.substring_index("rule_name", ":", -1).alias("target"),
        F.col("unexpected_count").alias("failures"),
        "success",
    )
