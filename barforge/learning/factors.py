"""Principal component analysis of daily returns across commodities."""

import json

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.learning.training import vectorize_features
from barforge.operators.instruments import listed
from barforge.operators.series import compute_clipped_log_returns
from barforge.runtime import materialize

_LOADINGS_SCHEMA = (
    "factor_no int, commodity string, loading double, explained_share double"
)


def compute_pca_loadings(
    bars_df: DataFrame, instruments_df: DataFrame, num_factors: int = 3
) -> DataFrame:
    """Compute each commodity's loadings on the leading principal components of the mean daily returns.

    Signs are normalized so each factor's largest absolute loading is positive. Zero variance yields no factors.
    """
    mean_returns_df = materialize(
        listed(compute_clipped_log_returns(bars_df), instruments_df, "commodity")
        .groupBy("trade_date", "commodity")
        .agg(F.avg("day_return").alias("move"))
    )
    # Safe to collect: the result has a row per commodity, so this list is no larger than the result.
    commodities = sorted(
        name for (name,) in mean_returns_df.select("commodity").distinct().collect()
    )
    returns_by_commodity = F.map_from_entries(
        F.collect_list(F.struct("commodity", "move"))
    )
    daily_returns_df = mean_returns_df.groupBy("trade_date").agg(
        returns_by_commodity.alias("moves")
    )
    names = F.from_json(F.lit(json.dumps(commodities)), "array<string>")
    features_df = daily_returns_df.select(
        F.transform(
            names, lambda name: F.coalesce(F.col("moves")[name], F.lit(0.0))
        ).alias("features")
    )

    loadings = []
    if commodities and features_df.select("features").distinct().count() > 1:
        model = PCA(k=min(num_factors, len(commodities)), inputCol="features").fit(
            vectorize_features(features_df)
        )
        for factor_no, (component, explained_share) in enumerate(
            zip(model.pc.toArray().T, model.explainedVariance), start=1
        ):
            oriented = component * np.sign(component[np.abs(component).argmax()])
            loadings += [
                (factor_no, name, float(loading), float(explained_share))
                for name, loading in zip(commodities, oriented)
            ]
    return bars_df.sparkSession.createDataFrame(loadings, _LOADINGS_SCHEMA)
