"""Compare recursive indicators with iterative reference implementations, and sketches with exact results."""

import numpy as np
import pytest

from tests.comparison import run_sql
from wickline import plain_sql
from wickline.analytics import queries

pytestmark = pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "sample_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_macd_matches_pandas_ewm(spark, data_dir):
    result = (
        queries.macd_signals(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["symbol", "ts"])
    )
    assert (
        len(result)
        == run_sql("SELECT 1 FROM stage_candles WHERE close > 0", data_dir).num_rows
    )
    for _, group in result.groupby("symbol"):
        fast, slow = (
            group["close"].astype(float).ewm(span=span, adjust=False).mean()
            for span in (12, 26)
        )
        signal = (fast - slow).ewm(span=9, adjust=False).mean()
        for name, expected in {
            "ema_12": fast,
            "ema_26": slow,
            "macd": fast - slow,
            "macd_signal": signal,
        }.items():
            assert ((group[name] - expected).abs() <= 1e-12 * slow).all(), name
        assert group["macd"].iloc[0] == group["macd_signal"].iloc[0] == 0


def test_rsi_matches_iterative_reference(spark, data_dir):
    result = (
        queries.relative_strength(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["symbol", "day"])
    )
    closes = (
        run_sql(plain_sql.load_statements()["daily_closes"], data_dir)
        .to_pandas()
        .sort_values(["symbol", "day"])
    )
    assert result["close"].tolist() == closes["close"].tolist()
    for _, group in result.groupby("symbol"):
        price_changes = np.diff(group["close"].to_numpy(float))
        gains_and_losses = np.maximum([price_changes, -price_changes], 0).T
        expected = np.full(len(group), np.nan)
        for i in range(14, len(group)):
            if i == 14:
                averages = gains_and_losses[:14].mean(axis=0)
            else:
                averages = (13 * averages + gains_and_losses[i - 1]) / 14
            expected[i] = 100 * averages[0] / averages.sum() if averages.any() else 50
        np.testing.assert_allclose(group["rsi"], expected, rtol=1e-10)


def test_approx_volume_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        """SELECT coalesce(industry, '') AS industry, date_trunc('month', ts)::DATE AS month, list(volume) AS volumes
           FROM stage_candles LEFT JOIN stage_profiles USING (symbol) WHERE volume IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    groups = {
        (row["industry"], row["month"]): np.array(row["volumes"])
        for row in exact.to_pylist()
    }
    for row in queries.approx_volume_quantiles(spark, data_dir).collect():
        volumes = groups.pop((row["industry"], row["month"]))
        assert row["candles"] == len(volumes)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in volumes
            assert (volumes < row[name]).mean() <= quantile + 0.005 and (
                volumes <= row[name]
            ).mean() >= quantile - 0.005
    assert not groups


def test_approx_active_symbol_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        """SELECT coalesce(exchange, ''), grain, date_trunc(grain, ts)::DATE, count(*), count(DISTINCT symbol)
           FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM stage_candles WHERE volume > 0)
           LEFT JOIN stage_profiles USING (symbol) GROUP BY ALL""",
        data_dir,
    )
    groups = {
        tuple(row.values())[:3]: tuple(row.values())[3:] for row in exact.to_pylist()
    }
    for *key, candle_count, estimate in queries.approx_active_symbols(
        spark, data_dir
    ).collect():
        expected_candle_count, symbol_count = groups.pop(tuple(key))
        assert (
            candle_count == expected_candle_count
            and estimate >= 1
            and abs(estimate - symbol_count) <= max(2, 0.05 * symbol_count)
        )
    assert not groups


def test_approx_median_close_matches_exact_median(spark, data_dir):
    exact = run_sql(
        """SELECT symbol, ts, count(close) OVER year AS closes, quantile_disc(close, 0.5) OVER year AS median_close
           FROM stage_candles WINDOW year AS (PARTITION BY symbol ORDER BY epoch(ts) RANGE 364 * 86400 PRECEDING)
           ORDER BY symbol, ts""",
        data_dir,
    )
    result = (
        queries.approx_median_close_52wk(spark, data_dir)
        .orderBy("symbol", "ts")
        .toArrow()
    )
    for name in ("closes", "median_close"):
        assert result[name].to_pylist() == exact[name].to_pylist()
