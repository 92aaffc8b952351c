"""Customer behaviour models: repeat purchase prediction and segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.evaluation import (
    EvaluationResult,
    evaluate,
    feature_vector,
    with_age,
)
from tillhouse.operators.frames import union_all
from tillhouse.reports.customers import purchase_history
from tillhouse.scratch import materialize_measured
from tillhouse.warehouse.mart import Mart


def predict_repeat_purchase(orders: DataFrame, horizon: int = 90) -> EvaluationResult:
    """Predict each customer's `probability` of ordering again within `horizon` days.

    Predictions are made as of `horizon` days before the latest order. A logistic regression is
    trained on snapshots from one horizon earlier and, to capture seasonality, one year earlier, so
    the evaluation period cannot leak into training. The baseline ranks customers by `recency_days`
    alone. Falls back to a constant probability only if the training data lacks either class.
    """
    valid_orders = orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
    orders_with_age = with_age(
        valid_orders.select("customer_id", "order_date"), "order_date"
    )
    cutoff_offsets = sorted({horizon, max(horizon, 365)})
    train_df, class_counts = materialize_measured(
        union_all(
            _build_purchase_features(orders_with_age, horizon + days, horizon)
            for days in cutoff_offsets
        ),
        returned=F.count_if("bought_again"),
        stayed_away=F.expr("count_if(NOT bought_again)"),
    )
    test_df = _build_purchase_features(orders_with_age, horizon, horizon)
    num_examples = sum(class_counts.values())
    if is_fitted := all(class_counts.values()):
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=1 / num_examples,
            tol=1e-3,
            predictionCol="probability",
        )
        predictions = regression.fit(train_df).transform(test_df)
    else:
        predictions = test_df.withColumn(
            "probability", F.lit((class_counts["returned"] + 1) / (num_examples + 2))
        )

    result_df, metrics = evaluate(
        predictions.select(
            "customer_id", "recency_days", "bought_again", "probability"
        ),
        predicted_share=F.avg("probability"),
        actual_share=F.expr("avg(int(bought_again))"),
        training_rows=F.lit(num_examples if is_fitted else 0),
    )
    return EvaluationResult(result_df, {**_compute_roc_aucs(result_df), **metrics})


def segment_customers(mart: Mart, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster customers with k-means on their standardised log recency, frequency and spend."""
    rfm_cols = ["recency_days", "orders", "total_spent"]
    customers = purchase_history(mart).select("customer_id", *rfm_cols)
    log_cols = [F.expr(f"log1p(greatest({name}, 0))") for name in rfm_cols]
    stats = customers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev for col, (mean, stddev) in zip(log_cols, stats) if stddev
    ]
    if not scaled_cols:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.select("*", feature_vector(scaled_cols))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def _build_purchase_features(
    orders: DataFrame, cutoff_age: int, horizon: int
) -> DataFrame:
    """Build customer features as of `cutoff_age` days ago, labelled by the next `horizon` days."""
    customers = (
        orders.withColumn("age", F.col("age") - cutoff_age)
        .groupBy("customer_id")
        .agg(
            F.expr(f"any(age BETWEEN {-horizon} AND -1) AS bought_again"),
            F.expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            F.expr("max(age) AS tenure"),
            F.expr("count_if(age >= 0) AS orders"),
            F.expr("count_if(age BETWEEN 0 AND 364) AS last_year"),
            F.expr(f"count_if(age BETWEEN 0 AND {horizon - 1}) AS last_horizon"),
        )
        .where("tenure >= 0")
    )
    # Expected number of orders since the last one, at the customer's historical order rate.
    expected_orders = f"recency_days * orders / (tenure - recency_days + {horizon})"
    counts = [
        "recency_days",
        "tenure",
        "orders",
        "last_year",
        "last_horizon",
        expected_orders,
    ]
    features = [
        F.expr("recency_days / 365"),
        *(F.expr(f"log1p({count})") for count in counts),
    ]
    label = F.expr("double(bought_again) AS label")
    return customers.select(
        "customer_id", "recency_days", "bought_again", feature_vector(features), label
    )


def _compute_roc_aucs(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC for the model and the recency baseline, counting ties as half.

    Customers are bucketed by day of recency and by probability in steps of 0.0001, which bounds
    the number of rows that the window has to sort.
    """
    bucket_counts = (
        predictions.selectExpr(
            """stack(2, 'model_auc', int(probability * 10000), 'baseline_auc', -recency_days)
               AS (ranking, level)""",
            "bought_again",
        )
        .groupBy("ranking", "level")
        .agg(
            F.expr("count_if(bought_again) AS hits"),
            F.expr("count_if(!bought_again) AS misses"),
        )
    )
    cumulative_negatives = F.sum("misses").over(
        Window.partitionBy("ranking").orderBy("level")
    )
    auc = (
        "try_divide(sum(hits * (so_far - misses / 2)), double(sum(hits)) * sum(misses))"
    )
    return dict(
        bucket_counts.withColumn("so_far", cumulative_negatives)
        .groupBy("ranking")
        .agg(F.expr(auc))
        .collect()
    )
