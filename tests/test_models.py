"""Tests that models meet quality thresholds on held-out data and have no look-ahead bias."""

import math
import random
from datetime import date
from statistics import fmean, pstdev, stdev

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import plain
from tests.support.comparing import assert_rows_equal, collect_sorted_rows
from tests.support.tables import (
    MIDNIGHT_MS,
    WINDOW_MS,
    create_df,
    group_rows,
    make_archive_record,
)
from tickloom.functions.clock import HOUR, day_start_millis
from tickloom.models import (
    anomalies,
    factors,
    regimes,
    segments,
    spike_chance,
    volatility_forecast,
)
from tickloom.plans import models
from tickloom.sources.tables import read_table

FIRST_TEST_DAY = date(2025, 3, 1)
CUTOFF = day_start_millis(FIRST_TEST_DAY)


def test_volatility_forecast_beats_previous_day_baseline(spark, data_dir):
    expected = []
    for symbol, records in plain.read_price_histories(data_dir).items():
        daily_volatility = []
        for day, rows in group_rows(
            records, lambda row: plain.millis_to_date(row.bucket_ms)
        ).items():
            prices = [row.avg_price for row in rows]
            if len(prices) >= 5 and stdev(prices) > 1e-6 * fmean(prices):
                daily_volatility.append((day, math.log(stdev(prices) / fmean(prices))))
        expected += [
            (symbol, *curr, prev[1])
            for prev, curr in zip(daily_volatility, daily_volatility[1:])
            if curr[0] >= FIRST_TEST_DAY
        ]
    rows = collect_sorted_rows(models.volatility_forecast(spark, data_dir))
    assert_rows_equal([row[:4] for row in rows], expected)
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert np.isfinite(forecast).all()
    assert len(rows) < 100 or math.dist(forecast, actual) <= 0.95 * math.dist(
        baseline, actual
    )


def test_spike_labels(spark, odd_dir, as_if_huge):
    expected = [
        (*pair[0][:3], bool(plain.alerts(pair)))
        for records in plain.read_price_histories(odd_dir).values()
        for pair in zip(records, records[1:])
        if pair[0].bucket_ms >= CUTOFF
    ]
    scored_df = models.spike_probability(spark, odd_dir)
    assert_rows_equal(
        scored_df.filter(col("spike_chance").between(0, 1)).drop("spike_chance"),
        expected,
    )


def test_spike_probabilities_meet_auc_threshold_and_match_base_rate(spark, sample_dir):
    rows = collect_sorted_rows(models.spike_probability(spark, sample_dir))
    probabilities = np.array([row.spike_chance for row in rows])
    labels = np.array([row.next_spikes for row in rows])
    assert (
        np.greater.outer(probabilities[labels], probabilities[~labels]).mean() >= 0.75
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)


@pytest.mark.parametrize(
    "features, is_early",
    [
        (spike_chance.examples, f"next_bucket_ms < {CUTOFF}"),
        (volatility_forecast.daily_features, f"trade_day < '{FIRST_TEST_DAY}'"),
    ],
)
def test_features_do_not_leak_future_data(spark, odd_dir, features, is_early):
    archive_df = read_table(spark, odd_dir, "window_archive")
    assert_rows_equal(
        features(archive_df).filter(is_early),
        features(archive_df.filter(col("bucket_ms") < CUTOFF)),
    )


def test_symbol_clustering_converges(spark, data_dir):
    expected = []
    for symbol, records in plain.read_price_histories(data_dir).items():
        prices = [row.avg_price for row in records]
        activity = math.log(fmean(row.trade_count for row in records))
        relative_range = fmean(
            abs(row.max_price - row.min_price) / row.avg_price for row in records
        )
        log_features = math.log1p(10000 * relative_range), math.log1p(
            100 * pstdev(prices) / fmean(prices)
        )
        expected += [(symbol, activity, *log_features)] * (len(records) >= 20)
    rows = collect_sorted_rows(models.symbol_segments(spark, data_dir))
    assert_rows_equal([row[:4] for row in rows], expected)
    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).all()
    assert np.square(distances.min(axis=0)).sum() <= 0.6 * np.square(points).sum()


def test_saved_segmentation_model_assigns_new_symbols(spark, tmp_path):
    def create_archive_df(**trade_counts):
        rows = [
            make_archive_record(record_id, symbol, 1.0, 0, trade_count=count)
            for symbol, count in trade_counts.items()
            for record_id in range(20)
        ]
        return create_df(spark, "window_archive", rows)

    known_df = segments.segment_symbols(
        create_archive_df(quiet=1, also_quiet=1, busy=900), str(tmp_path)
    )
    assert_rows_equal(
        known_df.select("symbol", "segment"),
        [("quiet", 0), ("also_quiet", 0), ("busy", 1)],
    )
    new_df = segments.Segmentation.load(spark, str(tmp_path)).assign(
        segments.build_symbol_features(create_archive_df(new=500))
    )
    assert_rows_equal(new_df.select("symbol", "segment"), [("new", 1)])


def assert_principal_components(result_df, data_dir):
    returns = {
        symbol: by_hour
        for symbol, by_hour in sorted(plain.hourly_returns(data_dir).items())
        if len(by_hour) >= 12
    }
    matrix = np.array(
        [
            [by_hour.get(hour, 0.0) for by_hour in returns.values()]
            for hour in set().union(*returns.values())
        ]
    )
    _, singular_values, components = np.linalg.svd(matrix - matrix.mean(axis=0))
    rows = collect_sorted_rows(result_df)
    assert [row[:2] for row in rows] == [
        (symbol, factor_no) for symbol in returns for factor_no in (1, 2, 3)
    ]
    loadings = np.reshape([row.loading for row in rows], (-1, 3))
    assert abs(components[:3] @ loadings) == pytest.approx(np.eye(3), abs=1e-6)
    assert [row.variance_share for row in rows[:3]] == pytest.approx(
        singular_values[:3] ** 2 / np.square(singular_values).sum()
    )


def test_factors_match_svd(spark, data_dir):
    assert_principal_components(models.return_factors(spark, data_dir), data_dir)


def test_factors_computed_in_blocks_match_svd(spark, odd_dir):
    factors_df = factors.compute_principal_factors(
        read_table(spark, odd_dir, "window_archive"), block_cells=1
    )
    assert_principal_components(factors_df, odd_dir)


def garch(returns, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and one-step volatility forecast. ``alpha`` and ``beta`` may be arrays."""
    variance = long_run_variance = fmean(value**2 for value in returns)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood = log_likelihood - 0.5 * (value**2 / variance + np.log(variance))
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_at_least_as_well_as_grid_search(spark, data_dir):
    returns = plain.hourly_returns(data_dir)
    series = {
        symbol: list(by_hour.values())
        for symbol, by_hour in returns.items()
        if len(by_hour) >= 24
    }
    series = {
        symbol: values
        for symbol, values in series.items()
        if fmean(np.square(values)) > 1e-18
    }
    grid = (
        np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)]).T
        / 20
    )
    rows = collect_sorted_rows(models.garch_volatility(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (symbol, len(values)) for symbol, values in series.items()
    )
    for row in rows:
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta <= 0.999
        assert row[4:] == pytest.approx(garch(series[row.symbol], row.alpha, row.beta))
        assert row.log_likelihood >= garch(series[row.symbol], *grid)[0].max() - 1e-6


def test_regimes_label_every_hourly_return(spark, data_dir):
    rows = collect_sorted_rows(models.volatility_regimes(spark, data_dir))
    returns = plain.hourly_returns(data_dir)
    assert_rows_equal(
        [row[:3] for row in rows],
        [(symbol, *item) for symbol in returns for item in returns[symbol].items()],
    )
    assert {row.regime for row in rows} == {"calm", "turbulent"}


def test_regimes_recover_simulated_high_volatility_periods(spark, tmp_path):
    def is_turbulent(hour_ms):
        return hour_ms // HOUR % 200 >= 160

    rng, records = random.Random(6), []
    for symbol, scale in (("quiet", 0.001), ("lively", 0.02)):
        price = 100.0
        for hour_ms in range(MIDNIGHT_MS, MIDNIGHT_MS + 1500 * HOUR, HOUR):
            price *= rng.lognormvariate(0, scale * (4 if is_turbulent(hour_ms) else 1))
            records.append(make_archive_record(len(records), symbol, price, hour_ms))
    rows = collect_sorted_rows(
        regimes.label_regimes(
            create_df(spark, "window_archive", records), str(tmp_path)
        )
    )
    assert (
        fmean((row.regime == "turbulent") == is_turbulent(row.hour_ms) for row in rows)
        > 0.95
    )
    calm_variance, turbulent_variance = regimes.RegimeModel.load(
        spark, str(tmp_path)
    ).variances
    assert turbulent_variance / calm_variance == pytest.approx(16, rel=0.25)


def test_regime_posteriors_match_forward_backward_over_full_history(spark, tmp_path):
    rng, price, records = random.Random(8), 100.0, []
    for hour in range(3001):
        price *= rng.lognormvariate(0, 0.03 if hour % 170 < 30 else 0.01)
        records.append(make_archive_record(hour, "A", price, MIDNIGHT_MS + hour * HOUR))
    rows = collect_sorted_rows(
        regimes.label_regimes(
            create_df(spark, "window_archive", records), str(tmp_path)
        )
    )
    model = regimes.RegimeModel.load(spark, str(tmp_path))
    squared_returns = np.square([row.log_return for row in rows])
    transitions = np.array(model.transitions)
    densities = np.exp(
        -squared_returns[:, None] / squared_returns.mean() / model.variances / 2
    ) / np.sqrt(model.variances)
    forward = [model.start * densities[0]]
    backward = [np.ones(2)]
    for forward_density, backward_density in zip(densities[1:], densities[:0:-1]):
        forward.append(forward[-1] / forward[-1].sum() @ transitions * forward_density)
        backward.append(
            transitions @ (backward_density * backward[-1] / backward[-1].sum())
        )
    state_weights = np.array(forward) * backward[::-1]
    assert model.converged
    assert [row.turbulent_chance for row in rows] == pytest.approx(
        state_weights[:, 1] / state_weights.sum(axis=1)
    )


def test_every_record_gets_a_finite_anomaly_score(spark, data_dir):
    rows = collect_sorted_rows(models.window_anomaly_scores(spark, data_dir))
    records = [
        row
        for history in plain.read_price_histories(data_dir).values()
        for row in history
    ]
    assert_rows_equal(
        [row[:3] for row in rows if math.isfinite(row.anomaly_score)],
        [row[:3] for row in records],
    )


def test_flags_multivariate_outlier_with_typical_individual_values(spark, tmp_path):
    rng, records = random.Random(7), []
    for record_id in range(500):
        count = rng.randint(5, 200)
        activity_fields = {
            "trade_count": count,
            "total_volume": count * rng.uniform(0.9, 1.1),
        }
        records.append(
            make_archive_record(
                record_id,
                "A",
                rng.uniform(99, 101),
                record_id * WINDOW_MS,
                **activity_fields,
            )
        )
    records[250] = records[250]._replace(trade_count=30, total_volume=170.0)
    rows = collect_sorted_rows(
        anomalies.score_windows(
            create_df(spark, "window_archive", records), str(tmp_path)
        )
    )
    assert [row.record_id for row in rows if row.is_anomaly] == [250]
    assert max(abs(rows[250].volume_z), abs(rows[250].trades_z)) < 2
