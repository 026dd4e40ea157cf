"""Train an off-market price classifier on labelled trades and use it to score later trades."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tenorwise.functions.times import to_utc_midnight
from tenorwise.plans.lineage import checkpoint
from tenorwise.sources.results import ResultStore

# Deviation from the model price in basis points of yield, so that maturities are comparable.
_GAP_BPS_SQL = "nanvl(100 * price_gap / (1e4 * dv01 / abs(notional) + 0.05), NULL)"

# One piecewise-linear feature per doubling of the price gap lets the model learn any threshold from
# 4 to 2,048 bp.
FEATURE_EXPRESSIONS = (
    *(
        f"least(greatest(log2(abs(gap_bps)) - {exponent}, 0), 1)"
        for exponent in range(2, 11)
    ),
    "signum(gap_bps) * least(ln(1 + abs(gap_bps)), 5)",
    "ln(1 + datediff(as_of, curve_date))",
    "double(dv01 = 0)",
    "double(gap_bps IS NULL)",
    "double(price_pct <= 0)",
)

# Training stops once the relative loss improvement per iteration falls below this tolerance,
# regardless of the iteration count.
TOLERANCE = 1e-6
_UNLIMITED_ITERATIONS = 2**31 - 1


def build_trade_features(priced_trades: DataFrame) -> DataFrame:
    """Build the feature array for trades with model prices. Null features are imputed as 0."""
    features_sql = ", ".join(
        f"coalesce({feature}, 0D)" for feature in FEATURE_EXPRESSIONS
    )
    return priced_trades.withColumn("gap_bps", expr(_GAP_BPS_SQL)).selectExpr(
        "trade_id", "traded_at", "off_market", f"array({features_sql}) AS inputs"
    )


def train_classifier(features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the labelled rows from :func:`build_trade_features`.

    One all-zero example per class acts as a prior, so training succeeds even if one or both classes
    have no labelled rows.
    """
    labelled_df = features.where("off_market IS NOT NULL").selectExpr(
        "double(off_market)", "inputs"
    )
    prior_df = features.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", f"array_repeat(0D, {len(FEATURE_EXPRESSIONS)}) AS inputs"
    )
    training_df = prior_df.union(labelled_df).withColumn(
        "features", array_to_vector("inputs")
    )
    return LogisticRegression(
        regParam=0.001, tol=TOLERANCE, maxIter=_UNLIMITED_ITERATIONS
    ).fit(training_df)


def flag_trades(
    priced_trades: DataFrame, cutoff_date: date, results: ResultStore
) -> DataFrame:
    """Train and save a model on trades before ``cutoff_date``, then reload it and score the rest."""
    features = checkpoint(build_trade_features(priced_trades))
    is_training = col("traded_at") < to_utc_midnight(cutoff_date)
    model_path = results.path("off_market_model")
    train_classifier(features.where(is_training)).write().overwrite().save(model_path)

    scoring_df = features.where(~is_training).withColumn(
        "features", array_to_vector("inputs")
    )
    return (
        LogisticRegressionModel.load(model_path)
        .transform(scoring_df)
        .select(
            "trade_id",
            "off_market",
            vector_to_array("probability")[1].alias("probability"),
        )
    )
