"""Test models against brute-force references or by their accuracy on held-out data."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tests.rows import (
    make_candle,
    day,
    make_dataframe,
    make_profile,
    collect_sorted_rows,
)
from wickline import plain_sql
from wickline.models import (
    anomalies,
    comovement,
    factor,
    forecasts,
    industries,
    queries,
    segments,
)
from wickline.schemas import CANDLES, PROFILES, STOCKS
from wickline.sources.tables import Inputs


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(df):
    return df.toArrow().to_pandas()


def build_return_matrix(data_dir):
    """Pivot clipped log returns to one row per symbol and one column per date, with NaN for missing values."""
    closes = (
        run_sql(plain_sql.load_statements()["daily_closes"], data_dir)
        .to_pandas()
        .dropna()
    )
    closes["move"] = np.log(closes["growth"]).clip(-0.2, 0.2)
    return closes.pivot(index="symbol", columns="day", values="move")


def make_candles_from_returns(symbol, log_returns):
    return [
        make_candle(symbol, day(n), 100 * math.exp(cum_return))
        for n, cum_return in enumerate(np.cumsum([0, *log_returns]))
    ]


def test_leading_factor_matches_first_singular_vector(spark, data_dir):
    returns = build_return_matrix(data_dir)
    _, singular_values, vectors = np.linalg.svd(returns.fillna(0), full_matrices=False)
    expected = vectors[0] * np.sign(vectors[0][np.abs(vectors[0]).argmax()])
    result = table(queries.leading_market_factor(spark, data_dir)).sort_values("day")
    assert list(result["day"]) == list(returns.columns) and list(
        result["symbols"]
    ) == list(returns.count())
    assert np.linalg.norm(result["factor"] - expected) < 1e-3
    np.testing.assert_allclose(
        result["explained_share"],
        singular_values[0] ** 2 / (singular_values**2).sum(),
        rtol=1e-7,
    )


def test_leading_factor_is_null_for_constant_prices(spark):
    result = factor.compute_leading_factor(
        make_dataframe(spark, CANDLES, make_candles_from_returns("A", [0.0]))
    )
    assert collect_sorted_rows(result, "symbols", "factor", "explained_share") == [
        (1, None, None)
    ]


def test_comoving_pairs_have_high_recall_and_no_false_positives(
    spark, large_sample_dir
):
    returns = build_return_matrix(large_sample_dir)
    returns = returns[
        (returns.count(axis=1) >= 120) & returns.fillna(0).any(axis=1)
    ].fillna(0)
    unit_vectors = returns.to_numpy() / np.linalg.norm(returns, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    expected = {
        (returns.index[a], returns.index[b]): cosines[a, b]
        for a, b in np.argwhere(cosines >= 0.9)
    }
    actual = collect_sorted_rows(queries.approx_comoving_pairs(spark, large_sample_dir))
    assert len(actual) >= 0.9 * len(expected) > 0
    for a, b, similarity in actual:
        assert similarity == pytest.approx(expected.pop((a, b)), abs=1e-12)


def test_finds_all_pairs_of_duplicate_and_near_duplicate_series(spark):
    rng = np.random.default_rng(0)
    base_returns = rng.normal(0, 0.02, 130)
    similar_symbols = [f"COPY{n:02}" for n in range(24)]
    rows = [
        row
        for n, symbol in enumerate(similar_symbols)
        for row in make_candles_from_returns(
            symbol, base_returns + rng.normal(0, 0.002 * (n % 2), 130)
        )
    ]
    rows += [
        row
        for n in range(20)
        for row in make_candles_from_returns(f"OTHER{n}", rng.normal(0, 0.02, 130))
    ]
    pairs = comovement.find_comoving_pairs(
        make_dataframe(spark, CANDLES, rows), tile_size=5
    )
    assert collect_sorted_rows(pairs, "symbol_a", "symbol_b") == [
        (a, b) for a in similar_symbols for b in similar_symbols if a < b
    ]


def test_garch_fits_are_consistent_and_no_worse_than_grid_search(spark, data_dir):
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)])
    series = {
        symbol: row.dropna().to_numpy()
        for symbol, row in build_return_matrix(data_dir).iterrows()
    }
    fits = queries.fit_garch(spark, data_dir).collect()
    assert sorted(fit["symbol"] for fit in fits) == [
        symbol for symbol, r in series.items() if len(r) >= 250 and r.any()
    ]
    for fit in fits:
        returns = series[fit["symbol"]]
        alpha, beta = np.vstack([[fit["alpha"], fit["beta"]], grid]).T
        long_run_variance = np.mean(returns**2)
        variance = np.full(len(alpha), long_run_variance)
        log_likelihood = 0
        for log_return in returns:
            log_likelihood -= (np.log(variance) + log_return**2 / variance) / 2
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * log_return**2
                + beta * variance
            )
        assert (
            min(fit["alpha"], fit["beta"]) >= 0 and fit["alpha"] + fit["beta"] <= 0.999
        )
        actual = [
            fit[name]
            for name in ("days", "long_variance", "log_likelihood", "next_variance")
        ]
        assert actual == pytest.approx(
            [len(returns), long_run_variance, log_likelihood[0], variance[0]], rel=1e-9
        )
        assert log_likelihood[0] >= log_likelihood.max() - 1e-6


def test_volume_forecasts_beat_naive_baseline(spark, sample_dir):
    expected = run_sql(
        """SELECT symbol, day, actual, lag(actual) OVER history AS previous
           FROM (SELECT symbol, ts::DATE AS day, ln(sum(volume::DOUBLE)) AS actual
                 FROM stage_candles WHERE volume > 0 GROUP BY ALL)
           WINDOW history AS (PARTITION BY symbol ORDER BY day)
           QUALIFY row_number() OVER history > 20 AND day >= '2023-09-01' ORDER BY symbol, day""",
        sample_dir,
    ).to_pandas()
    result = table(queries.forecast_volume(spark, sample_dir)).sort_values(
        ["symbol", "day"]
    )
    np.testing.assert_allclose(
        result[["actual", "previous"]], expected[["actual", "previous"]], rtol=1e-12
    )
    model_error, naive_error = (
        np.linalg.norm(result[name] - result["actual"])
        for name in ("predicted", "previous")
    )
    assert model_error <= 0.92 * naive_error


def test_breakout_probabilities_meet_auc_threshold(spark, large_sample_dir):
    expected = run_sql(
        f"""WITH months AS ({plain_sql.load_statements()["month_closes"]})
            SELECT own.symbol, own.month, own.close, own.top_close, later.month_high > own.top_close AS broke_out
            FROM months own
            JOIN months later ON later.symbol = own.symbol AND later.month = own.month + INTERVAL 1 MONTH
            WHERE own.month >= '2023-06-01' ORDER BY ALL""",
        large_sample_dir,
    ).to_pandas()
    result = table(
        queries.predict_52wk_breakout(spark, large_sample_dir).orderBy(
            "symbol", "month"
        )
    )
    assert (
        result[expected.columns].equals(expected)
        and result["probability"].between(0, 1).all()
    )
    positives = result["broke_out"].sum()
    negatives = (~result["broke_out"]).sum()
    roc_auc = (
        result["probability"].rank()[result["broke_out"]].mean() - (positives + 1) / 2
    ) / negatives
    assert roc_auc >= 0.8


@pytest.mark.parametrize(
    ("model", "period", "output"),
    [
        (forecasts.forecast_volume, "day", "predicted"),
        (forecasts.predict_breakouts, "month", "probability"),
    ],
)
def test_forecasts_have_no_lookahead_bias(spark, awkward_dir, model, period, output):
    candles = Inputs(spark, awkward_dir).candles
    is_future = F.col("ts") >= day(301 if period == "day" else 303)
    multiplier = F.when(is_future, 3).otherwise(1)
    perturbed_candles = candles.withColumns(
        {name: F.col(name) * multiplier for name in ("close", "volume")}
    )
    expected, actual = (
        table(
            model(df, date(2023, 6, 1))
            .where(F.col(period) <= day(301).date())
            .orderBy("symbol", period)
        )[output]
        for df in (candles, perturbed_candles)
    )
    assert len(expected) > 0
    np.testing.assert_allclose(actual, expected, rtol=1e-6)


@pytest.mark.parametrize("cutoff", [date(2020, 1, 1), date(2023, 2, 1)])
def test_forecasts_handle_empty_or_constant_training_data(spark, cutoff):
    candles = make_dataframe(
        spark, CANDLES, make_candles_from_returns("A", [0.0] * 100)
    )
    np.testing.assert_allclose(
        table(forecasts.forecast_volume(candles, cutoff))["predicted"], math.log(100)
    )
    assert (
        table(forecasts.predict_breakouts(candles, cutoff))["probability"]
        .between(0, 1)
        .all()
    )


def test_clusters_are_a_k_means_solution(spark, data_dir):
    expected = run_sql(
        """SELECT symbol, avg(ln(close::DOUBLE)), avg(ln(volume::DOUBLE)), avg(ln(high::DOUBLE / low::DOUBLE))
           FROM stage_candles WHERE low > 0 AND close > 0 AND volume > 0 AND high >= low
           GROUP BY symbol HAVING count(*) >= 20 ORDER BY symbol""",
        data_dir,
    ).to_pandas()
    result = table(queries.cluster_symbols(spark, data_dir).orderBy("symbol"))
    features = result[list(segments.FEATURES)]
    np.testing.assert_allclose(features, expected.iloc[:, 1:], rtol=1e-9)
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result["cluster"]).mean()
    nearest = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and (nearest == result["cluster"]).mean() >= 0.98
    )


def test_identical_symbols_form_one_cluster(spark):
    candles = make_dataframe(
        spark,
        CANDLES,
        [
            row
            for symbol in "ABC"
            for row in make_candles_from_returns(symbol, [0.0] * 25)
        ],
    )
    assert (
        collect_sorted_rows(segments.cluster_symbols(candles), "cluster") == [(0,)] * 3
    )


def test_industry_inference_beats_majority_class_baseline(spark, large_sample_dir):
    result = table(queries.infer_industry(spark, large_sample_dir))
    labelled = result[result["industry"] != ""]
    assert (
        set(result["predicted"]) <= set(labelled["industry"])
        and result["confidence"].between(0, 1).all()
    )
    baseline_accuracy = labelled["industry"].value_counts(normalize=True).max()
    assert (
        labelled["predicted"] == labelled["industry"]
    ).mean() >= baseline_accuracy + 0.15


@pytest.mark.parametrize(
    ("labels", "predictions"),
    [
        (["Ore", ""], [None, "Ore"]),
        (["Ore", "Code"], ["Code", "Ore"]),
        (["", ""], [None, None]),
    ],
)
def test_industry_inference_has_no_label_leakage(spark, labels, predictions):
    rows = [
        make_profile(f"S{n}", name=f"Only{n}", industry=label)
        for n, label in enumerate(labels)
    ]
    result = industries.infer_industry(
        make_dataframe(spark, PROFILES, rows), make_dataframe(spark, STOCKS, [])
    )
    actual = collect_sorted_rows(result, "symbol", "predicted", "confidence")
    expected = [(predicted, predicted is None) for predicted in predictions]
    assert [
        (predicted, confidence is None) for _, predicted, confidence in actual
    ] == expected


def test_anomaly_scores_flag_injected_errors_but_not_splits_or_market_shocks(spark):
    rng = random.Random(0)
    rows = {}
    for symbol in (f"S{n}" for n in range(15)):
        price = 100.0
        for n in range(80):
            shock = {40: 0.7, 41: 1 / 0.7}.get(n, 1)
            split = 4 if (symbol, n) == ("S9", 60) else 1
            price *= math.exp(rng.gauss(0, 0.01)) * shock / split
            volume = rng.uniform(80, 120)
            rows[symbol, n] = make_candle(
                symbol,
                day(n),
                price,
                high=price * 1.01,
                low=price * 0.99,
                volume=volume,
            )
    # Inject synthetic feed errors.
    rows["S1", 10] |= {
        name: 100 * rows["S1", 10][name] for name in ("open", "high", "low", "close")
    }
    rows["S2", 20]["high"] *= 10
    rows["S3", 30]["volume"] *= 1e4
    rows["S4", 50]["low"] = -1.0
    rows["S5", 70]["open"] = None

    scores = anomalies.score_candles(make_dataframe(spark, CANDLES, rows.values()))
    assert scores.where("score BETWEEN 0 AND 1").count() == len(rows)
    assert collect_sorted_rows(
        scores.where("score >= 0.5"), "symbol", "ts", "reason"
    ) == [
        ("S1", day(10), "price_spike"),
        ("S2", day(20), "wide_range"),
        ("S3", day(30), "volume_jump"),
        ("S4", day(50), "impossible_value"),
        ("S5", day(70), "missing_value"),
    ]
