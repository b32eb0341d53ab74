"""Predict the probability that a symbol's next window triggers a spike alert, using logistic regression."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    exp,
    lag,
    least,
    lit,
    log,
    log1p,
    pmod,
    sin,
    sqrt,
    struct,
    when,
)

from tickloom.functions.clock import DAY, MINUTE, epoch_micros
from tickloom.models.saved import Evaluation, LinearModel
from tickloom.operators.cleaning import filter_positive_records
from tickloom.operators.indicators import build_symbol_series
from tickloom.operators.reuse import materialize
from tickloom.operators.spikes import change_percent, is_spike
from tickloom.settings import THRESHOLD_PCT

FEATURES = [
    *("last_move", "recent_move", "usual_move", "spike_share"),
    *("last_gap", "recent_gap", "usual_gap"),
    *("range", "trades", "day_sine", "day_cosine"),
]

_RECENT, _USUAL = 5, 40
_MAX_ITERATIONS = 100


def examples(archive: DataFrame, threshold_pct: float = THRESHOLD_PCT) -> DataFrame:
    """Build backward-looking features and a ``next_spikes`` label for every record except each symbol's last."""

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        price = col("avg_price")
        gap_minutes = (col("bucket_ms") - lag("bucket_ms").over(window)) / MINUTE
        changes_df = df.withColumn(
            "prev_avg_price", lag(price).over(window)
        ).withColumns(
            {
                "move": log(least(change_percent(), lit(100.0)) + 0.01),
                "spiked": is_spike(threshold_pct),
                "gap": log1p(gap_minutes),
            }
        )
        short_window = window.rowsBetween(1 - _RECENT, 0)
        long_window = window.rowsBetween(1 - _USUAL, 0)
        price_move = when(col("prev_avg_price").isNotNull(), col("move"))
        time_of_day = pmod("bucket_ms", lit(DAY)) / DAY * math.tau
        features = {
            "last_move": price_move,
            "recent_move": avg(price_move).over(short_window),
            "usual_move": avg(price_move).over(long_window),
            "spike_share": sqrt(avg(col("spiked").cast("double")).over(long_window)),
            "last_gap": col("gap"),
            "recent_gap": avg("gap").over(short_window),
            "usual_gap": avg("gap").over(long_window),
            "range": log(
                least(F.abs(col("max_price") - col("min_price")) / price, lit(1.0))
                + 1e-4
            ),
            "trades": log("trade_count"),
            "day_sine": sin(time_of_day),
            "day_cosine": cos(time_of_day),
        }
        imputed_cols = (
            coalesce(features[name], lit(0.0)).alias(name) for name in FEATURES
        )
        features_df = changes_df.withColumn(
            "own", struct("record_id", "bucket_ms", *imputed_cols)
        )
        # The label comes from the next record, so lag the features onto that row.
        return features_df.withColumn("example", lag("own").over(window))

    return (
        build_symbol_series(
            filter_positive_records(archive),
            "avg_price",
            "min_price",
            "max_price",
            "trade_count",
        )
        .trailing(_USUAL + 1, add_features)
        .rows.filter(col("example").isNotNull())
        .select(
            "symbol",
            "example.*",
            col("bucket_ms").alias("next_bucket_ms"),
            col("spiked").alias("next_spikes"),
        )
    )


def train(examples_df: DataFrame) -> LinearModel:
    """Fit the log-odds of a spike. If either class is missing, fall back to the smoothed base rate."""
    num_positive, num_negative = examples_df.agg(
        count_if("next_spikes"), count_if(~col("next_spikes"))
    ).first()
    if not num_positive or not num_negative:
        return LinearModel(math.log((num_positive + 1) / (num_negative + 1)), {})
    labelled_df = examples_df.withColumn("label", col("next_spikes").cast("double"))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        labelled_df
    )
    model = LogisticRegression(regParam=1e-4, maxIter=_MAX_ITERATIONS, tol=1e-4).fit(
        assembled_df
    )
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    return LinearModel(
        model.intercept,
        weights,
        converged=model.summary.totalIterations < _MAX_ITERATIONS,
    )


def backtest(
    archive: DataFrame,
    location: str,
    cutoff: datetime,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Train on data available before the cutoff, save the model, and score later records with the saved model."""
    spark = archive.sparkSession
    cutoff_ms = epoch_micros(cutoff) // 1000
    examples_df = materialize(examples(archive, threshold_pct))
    train(examples_df.filter(col("next_bucket_ms") < cutoff_ms)).save(spark, location)
    probability = (1 / (1 + exp(-LinearModel.load(spark, location).score()))).alias(
        "spike_chance"
    )
    test_df = examples_df.filter(col("bucket_ms") >= cutoff_ms)
    scored_df = test_df.select(
        "record_id", "symbol", "bucket_ms", "next_spikes", probability
    )
    evaluate(scored_df).report(spark, location)
    return scored_df


def evaluate(scored_df: DataFrame) -> Evaluation:
    """Compute the row count, observed spike rate, mean predicted probability and ROC AUC."""
    labelled_df = scored_df.select(
        col("next_spikes").cast("double"), F.round("spike_chance", 4)
    ).toDF("label", "chance")
    num_rows, spike_rate, mean_probability = labelled_df.agg(
        count("*"), avg("label"), avg("chance")
    ).first()
    has_both_classes = num_rows and 0 < spike_rate < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(labelled_df)
        if has_both_classes
        else None
    )
    return Evaluation(
        {
            "rows": num_rows,
            "spike_share": spike_rate,
            "mean_chance": mean_probability,
            "roc_area": auc,
        }
    )
