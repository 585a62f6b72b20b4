"""Tests for fitted models: holdout accuracy on the largest datasets and exact invariants on edge-case data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barforge.defaults import TRAINING_CUTOFF
from barforge.learning import queries
from barforge.learning.factors import compute_pca_loadings
from barforge.learning.faults import (
    classify_faults,
    get_latest_review_labels,
    score_anomalies,
)
from barforge.learning.neighbours import find_similar_series
from barforge.learning.reentry import predict_reentry
from barforge.learning.regimes import RegimeModel, fit_regimes
from barforge.learning.training import read_quality_metrics
from barforge.learning.volatility import forecast
from barforge.sources.inputs import read_input, read_inputs
from barforge.statements import load_statement
from tests import brute_force
from tests.builders import day, make_df, make_bar_series
from tests.comparing import assert_same_rows, read_input_records, records, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def build_return_matrix(data_dir):
    """Return a matrix of clipped returns with one row per date and one column per symbol."""
    return pd.DataFrame(
        brute_force.compute_clipped_returns(
            read_input_records(data_dir, "published_bars")
        )
    ).sort_index()


def test_volatility_forecasts_beat_both_naive_baselines(spark, large_dir, tmp_path):
    forecasts_pdf = (
        queries.forecast_volatility(spark, large_dir, model_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    rmse = math.sqrt(((forecasts_pdf.forecast - forecasts_pdf.realized) ** 2).mean())
    metrics = read_quality_metrics(spark, str(tmp_path))
    assert metrics["forecast_rmse"] == pytest.approx(rmse)
    assert rmse < forecasts_pdf.realized.std() and rmse < 0.95 * metrics["recent_rmse"]
    assert (tmp_path / "model").is_dir()


def test_band_reentry_is_predicted_better_than_chance(spark, large_dir, tmp_path):
    rows = records(
        queries.predict_band_reentry(spark, large_dir, model_dir=str(tmp_path))
    )
    auc = brute_force.area_under_roc(rows, "probability", "reentered")
    assert auc > 0.62
    assert read_quality_metrics(spark, str(tmp_path))[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_supervised_and_unsupervised_models_detect_faulty_bars(spark, data_root):
    input_dir = f"{data_root}/sf0.01"
    assert (
        brute_force.area_under_roc(
            records(queries.classify_bad_bars(spark, input_dir)),
            "probability",
            "is_bad",
        )
        > 0.85
    )
    labels_df = get_latest_review_labels(read_input(spark, input_dir, "bar_reviews"))
    scores_df = queries.score_bar_anomalies(spark, input_dir).join(
        labels_df, ["symbol", "trade_date"]
    )
    assert brute_force.area_under_roc(records(scores_df), "score", "label") > 0.85


def test_forecasts_cover_every_example_with_its_realized_volatility(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""SELECT symbol, trade_date, if(count(*) OVER w = 10, sqrt(avg(clipped * clipped) OVER w), NULL) AS realized
            FROM ({load_statement("returns")})
            WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING)
            QUALIFY n >= 20 AND trade_date >= '{TRAINING_CUTOFF}'""",
    )
    rows = records(queries.forecast_volatility(spark, data_dir))
    assert all(0 <= row.pop("forecast") < math.inf for row in rows)
    assert_same_rows(rows, expected)


def test_reentry_predictions_cover_every_close_outside_its_bands(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""SELECT symbol, trade_date, percent_b,
                   lead(side IS NULL) OVER (PARTITION BY symbol ORDER BY trade_date) AS reentered
            FROM ({load_statement("framed_bars")}) QUALIFY side IS NOT NULL AND trade_date >= '{TRAINING_CUTOFF}'""",
    )
    rows = records(queries.predict_band_reentry(spark, data_dir))
    assert all(0 <= row.pop("probability") <= 1 for row in rows)
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "predict, output", [(forecast, "forecast"), (predict_reentry, "probability")]
)
def test_predictions_have_no_lookahead_bias(spark, data_dir, tmp_path, predict, output):
    bars_df = read_input(spark, data_dir, "published_bars")
    is_known = F.col("trade_date") < date(2024, 9, 1)
    with_future_df = predict(bars_df, TRAINING_CUTOFF, f"{tmp_path}/all").where(
        is_known
    )
    without_future_df = predict(
        bars_df.where(is_known), TRAINING_CUTOFF, f"{tmp_path}/known"
    )
    assert not without_future_df.isEmpty()
    assert_same_rows(
        *(
            df.select("symbol", "trade_date", output)
            for df in (with_future_df, without_future_df)
        )
    )


def test_fault_probabilities_cover_all_holdout_bars_without_label_leakage(
    spark, data_dir, tmp_path
):
    raw_df, reviews_df = read_inputs(spark, data_dir, "raw_bars", "bar_reviews")
    scored_df = queries.classify_bad_bars(spark, data_dir)
    expected_sql = f"""
        SELECT symbol, trade_date, last(is_bad ORDER BY reviewed_at, review_id) FILTER (is_bad IS NOT NULL) AS is_bad
        FROM raw_bars LEFT JOIN bar_reviews USING (symbol, trade_date)
        WHERE trade_date >= '{TRAINING_CUTOFF}' GROUP BY ALL"""
    assert_same_rows(
        scored_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        run_sql(data_dir, expected_sql),
    )
    without_holdout_labels_df = classify_faults(
        raw_df,
        reviews_df.where(F.col("trade_date") < TRAINING_CUTOFF),
        TRAINING_CUTOFF,
        str(tmp_path),
    )
    assert_same_rows(scored_df.drop("is_bad"), without_holdout_labels_df.drop("is_bad"))


def test_price_jump_shared_by_same_product_contracts_is_not_anomalous(spark):
    flat_closes = [100.0] * 21
    spike_closes = [100.0] * 10 + [130.0] + [100.0] * 10
    closes = {
        "P1": spike_closes,
        "P2": spike_closes,
        "Q1": spike_closes,
        "Q2": flat_closes,
    }
    raw_df = make_df(
        spark,
        "raw_bars",
        [row for symbol in closes for row in make_bar_series(symbol, closes[symbol])],
    )
    instruments_df = make_df(
        spark, "instruments", [(symbol, "c", symbol[0]) for symbol in closes]
    )
    first, second, *others = (
        score_anomalies(raw_df, instruments_df).orderBy("place").collect()
    )
    assert (first.symbol, first.trade_date, first.main_signal) == (
        "Q1",
        day(11),
        "level",
    )
    assert second.score < 1 < first.score
    assert [row.place for row in others] == list(range(3, 85))


def test_regimes_are_converged_clusters_ordered_by_volatility(
    spark, data_root, tmp_path
):
    regimes_pdf = (
        queries.volatility_regimes(spark, f"{data_root}/sf0.01", str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    points = regimes_pdf[["drift", "realized"]].apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = points.groupby(regimes_pdf.regime).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.realized.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == regimes_pdf.regime).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(regimes_pdf)), regimes_pdf.regime].sum()
        <= (points.to_numpy() ** 2).sum() / 2
    )
    assert np.allclose(
        RegimeModel.load(spark, str(tmp_path)).centres, centroids, atol=0.05
    )


def test_regimes_cover_every_symbol_month_with_enough_returns(spark, data_dir):
    expected_sql = f"""
        SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, avg(clipped) AS drift,
               sqrt(avg(clipped * clipped)) AS realized
        FROM ({load_statement("returns")}) GROUP BY ALL HAVING count(*) >= 10"""
    regimes_df = queries.volatility_regimes(spark, data_dir)
    assert_same_rows(
        regimes_df.where("regime BETWEEN 0 AND 3").drop("regime"),
        run_sql(data_dir, expected_sql),
    )


def test_four_distinct_points_yield_four_regimes_despite_duplicates(spark):
    points = (
        [(0.0, 0.0)] * 300 + [(0.1, 0.2)] * 50 + [(0.0, 0.001)] * 50 + [(0.0, 0.00101)]
    )
    monthly_df = make_df(spark, "drift double, realized double", points)
    assert dict(
        monthly_df.groupBy(fit_regimes(monthly_df).regime()).count().collect()
    ) == {0: 300, 1: 50, 2: 1, 3: 50}


def test_factors_are_the_leading_eigenvectors(spark, data_dir):
    commodity_by_symbol = {
        row["symbol"]: row["commodity"]
        for row in read_input_records(data_dir, "instruments")
    }
    matrix = (
        build_return_matrix(data_dir)
        .T.groupby(commodity_by_symbol)
        .mean()
        .dropna(how="all")
        .T.dropna(how="all")
        .fillna(0)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.cov())
    expected = [
        {
            "factor_no": factor_no,
            "commodity": commodity,
            "loading": float(
                loading * np.sign(max(eigenvectors[:, -factor_no], key=abs))
            ),
            "explained_share": float(eigenvalues[-factor_no] / eigenvalues.sum()),
        }
        for factor_no in range(1, min(3, len(eigenvalues)) + 1)
        for commodity, loading in zip(matrix.columns, eigenvectors[:, -factor_no])
    ]
    assert_same_rows(queries.commodity_factors(spark, data_dir), expected)


def test_zero_variance_yields_no_factors(spark):
    bars_df = make_df(spark, "published_bars", make_bar_series("A", [5.0] * 9))
    assert compute_pca_loadings(
        bars_df, make_df(spark, "instruments", [("A", "c")])
    ).isEmpty()


def test_garch_fits_are_consistent_and_match_or_beat_grid_search(spark, data_dir):
    returns = {
        symbol: list(values.dropna())
        for symbol, values in build_return_matrix(data_dir).items()
    }
    fits = queries.fit_garch(spark, data_dir).collect()
    assert fits and {fit.symbol for fit in fits} == {
        symbol for symbol, r in returns.items() if len(r) >= 250 and any(r)
    }
    for fit in fits:
        values = returns[fit.symbol]
        best_log_likelihood = max(
            brute_force.evaluate_garch(values, a / 20, b / 20)[0]
            for a in range(20)
            for b in range(20 - a)
        )
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.observations, fit.long_variance) == pytest.approx(
            (len(values), np.mean(np.square(values)))
        )
        recomputed = brute_force.evaluate_garch(values, fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(recomputed)
        assert fit.log_likelihood >= best_log_likelihood - 1e-6


def assert_neighbour_recall(neighbours_df, data_dir):
    matrix = build_return_matrix(data_dir)
    vectors = matrix.loc[:, (matrix.count() >= 60) & matrix.any()].fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    similarities = vectors.T @ vectors
    neighbours_pdf = neighbours_df.orderBy("place").toArrow().to_pandas()
    assert set(neighbours_pdf.symbol) == set(similarities)
    true_positives = 0
    for symbol, group in neighbours_pdf.groupby("symbol"):
        exact_similarities = similarities[symbol].drop(symbol)
        assert list(group.place) == [1, 2, 3, 4, 5] and group.neighbour.is_unique
        assert group.similarity.is_monotonic_decreasing and np.allclose(
            group.similarity, exact_similarities[group.neighbour]
        )
        true_positives += (
            group.similarity >= exact_similarities.nlargest(5).min() - 1e-9
        ).sum()
    assert true_positives / len(neighbours_pdf) >= 0.85


def test_neighbour_recall_on_large_dataset(spark, large_dir):
    assert_neighbour_recall(queries.approx_similar_series(spark, large_dir), large_dir)


def test_neighbour_recall_on_edge_case_series_with_small_blocks(spark, data_dir):
    assert_neighbour_recall(
        find_similar_series(
            read_input(spark, data_dir, "published_bars"), block_series=2
        ),
        data_dir,
    )


def test_identical_series_match_and_non_overlapping_series_still_gets_neighbours(spark):
    closes = [100.0 + i % 7 for i in range(70)]
    identical_bars = [
        row for i in range(20) for row in make_bar_series(f"copy {i}", closes)
    ]
    neighbours = find_similar_series(
        make_df(
            spark,
            "published_bars",
            [*identical_bars, *make_bar_series("apart", closes, first=500)],
        )
    ).collect()
    assert (
        len({(row.symbol, row.neighbour) for row in neighbours})
        == len(neighbours)
        == 21 * 5
    )
    assert all(
        row.similarity == pytest.approx(float(row.symbol != "apart"))
        for row in neighbours
    )


def test_neighbour_recall_with_many_buckets(spark):
    rng = np.random.default_rng(0)
    num_series = 6000
    num_days = 64
    returns = (
        rng.normal(size=(60, num_days))[rng.integers(60, size=num_series)]
        + rng.normal(size=(num_series, num_days))
    ) / 100
    closes = np.exp(np.cumsum(np.column_stack([np.zeros(num_series), returns]), axis=1))
    dates = [day(i) for i in range(num_days + 1)]
    symbols = np.repeat(np.arange(num_series), num_days + 1).astype(str)
    bars = {
        "symbol": symbols,
        "trade_date": dates * num_series,
        "close_price": closes.ravel(),
    }
    neighbours_pdf = (
        find_similar_series(spark.createDataFrame(pa.table(bars)), block_series=512)
        .toArrow()
        .to_pandas()
    )
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    fifth_best = np.partition(unit_vectors @ unit_vectors.T, -6, axis=1)[:, -6]
    assert (
        len(neighbours_pdf) == 5 * num_series
        and (
            neighbours_pdf.similarity
            >= fifth_best[neighbours_pdf.symbol.astype(int)] - 1e-9
        ).mean()
        >= 0.9
    )
