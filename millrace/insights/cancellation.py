"""Order cancellation prediction based on order amount and time of day."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log1p, when

from millrace.functions.times import to_utc_ntz
from millrace.session import create_local_dataframe
from millrace.storage.scratch import checkpoint
from millrace.storage.warehouse import Table, Warehouse

_OUTLIER_AMOUNT_THRESHOLD = 100_000
_HOURS_PER_BUCKET = 3
_MIN_PROBABILITY = 1e-4


def cancellation_model_table(warehouse: Warehouse) -> Table:
    return Table(
        warehouse, "models.order_cancellation", "feature string, weight double"
    )


def _is_cancelled() -> Column:
    return col("status") == "cancelled"


def _build_features() -> dict[str, Column]:
    """Build low-cardinality features. Non-positive and outlier amounts get flags to avoid biasing the slope."""
    amount = col("amount").cast("double")
    hour = F.hour(to_utc_ntz(col("created_at")))
    flags = {
        "no_amount": amount <= 0,
        "implausible_amount": amount > _OUTLIER_AMOUNT_THRESHOLD,
    }
    log_amount = when(flags["no_amount"] | flags["implausible_amount"], 0).otherwise(
        F.round(log1p(amount), 2)
    )
    for start_hour in range(0, 24, _HOURS_PER_BUCKET):
        flags[f"from_{start_hour:02d}h"] = hour.between(
            start_hour, start_hour + _HOURS_PER_BUCKET - 1
        )
    return {
        "log_amount": log_amount,
        **{name: flag.cast("double") for name, flag in flags.items()},
    }


def train(orders: DataFrame, model: Table) -> None:
    """Fit a logistic regression and store its weights.

    Orders are pre-aggregated in one pass into counts per feature combination (fewer than 20,000). Training
    then iterates over these weighted rows, in a deterministic order, instead of over individual orders.
    """
    features = _build_features()
    examples = orders.withColumns(
        {**features, "label": _is_cancelled().cast("double")}
    ).select(*features, "label")
    # Add one all-zero example per class so the fit is defined even when all orders have the same label.
    pseudo_examples = orders.sparkSession.range(0, 2, numPartitions=1).select(
        *[lit(0.0)] * len(features), "id"
    )
    weighted_examples = (
        examples.union(pseudo_examples).groupBy(*examples.columns).count()
    )
    weighted_examples = checkpoint(
        weighted_examples.repartition(1).sortWithinPartitions(*examples.columns)
    )
    # L2 regularization acts as a fixed prior: it keeps weights of rare flags near zero and weakens with more orders.
    reg_param = 5 / weighted_examples.agg(F.sum("count")).first()[0]
    lr_model = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-5
    ).fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            weighted_examples
        )
    )
    weights = [
        ("intercept", lr_model.intercept),
        *zip(features, lr_model.coefficients.toArray().tolist()),
    ]
    model.replace(create_local_dataframe(model.spark, weights, model.schema))


def score(orders: DataFrame, model: Table) -> DataFrame:
    """Predict each order's `cancel_probability` with the stored model, alongside its actual `cancelled` label."""
    weights = dict(model.read().collect())
    log_odds = sum(
        (value * weights[name] for name, value in _build_features().items()),
        lit(weights["intercept"]),
    )
    probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) / (1 + exp(-log_odds))
    return orders.select(
        col("id").alias("order_id"),
        _is_cancelled().alias("cancelled"),
        probability.alias("cancel_probability"),
    )
