"""Queries that train and apply models on the window archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, factors, garch, regimes, segments, spike_chance
from tickloom.models import volatility_forecast as forecast
from tickloom.plans.defaults import ARCHIVE_CUTOFF
from tickloom.sources.folders import new_work_folder
from tickloom.sources.tables import read_table


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily volatility from the cutoff onward, using a model trained on earlier days."""
    archive = read_table(spark, data_dir, "window_archive")
    return forecast.backtest(
        archive, new_work_folder(spark, "volatility-model"), ARCHIVE_CUTOFF.date()
    )


def spike_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-window spike probability from the cutoff onward, using a model trained on earlier data."""
    archive = read_table(spark, data_dir, "window_archive")
    return spike_chance.backtest(
        archive, new_work_folder(spark, "spike-model"), ARCHIVE_CUTOFF
    )


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments by activity and volatility."""
    return segments.segment_symbols(
        read_table(spark, data_dir, "window_archive"),
        new_work_folder(spark, "segment-model"),
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loadings on the top three principal components of hourly returns."""
    return factors.compute_principal_factors(
        read_table(spark, data_dir, "window_archive")
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast volatility for the next hour."""
    return garch.fit_garch_models(read_table(spark, data_dir, "window_archive"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the volatility regime of each symbol and hour as calm or turbulent."""
    return regimes.label_regimes(
        read_table(spark, data_dir, "window_archive"),
        new_work_folder(spark, "regime-model"),
    )


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each archived window relative to its symbol's history."""
    return anomalies.score_windows(
        read_table(spark, data_dir, "window_archive"),
        new_work_folder(spark, "anomaly-model"),
    )
