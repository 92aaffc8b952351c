"""Revenue and demand forecasts, trained on earlier days and evaluated on the most recent ones."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import or_zero
from tillhouse.models.evaluation import (
    EvaluationResult,
    evaluate,
    feature_vector,
    with_age,
)
from tillhouse.reports.trends import daily_revenue
from tillhouse.scratch import materialize_measured
from tillhouse.warehouse.mart import Mart

HORIZON_DAYS = 28

_DAYS_PER_YEAR = 365.25
_YEARLY_FOURIER_ORDER = 3
# Ridge penalty in equivalent training rows. Shrinks trend and seasonality on short histories.
_PRIOR_ROWS = 1.5
# Weekday effects are expected to exceed seasonal ones, so scale them up to regularize them less.
_WEEKDAY_SCALE = 4
# A day of the year is a recurring promotion if revenue always exceeded the fit by this factor.
_PROMOTION_FACTOR = 1.6


def forecast_daily_sales(mart: Mart, horizon: int = HORIZON_DAYS) -> EvaluationResult:
    """Return `actual` and `forecast` revenue for the last `horizon` days, with MAE metrics.

    The baseline is the mean revenue of the two preceding horizons. It is used as a fallback for
    the model only if no earlier day has revenue.
    """
    daily_df = with_age(
        daily_revenue(mart, min_days=3 * horizon), "full_date"
    ).selectExpr(
        "*", f"if(age >= {horizon} AND revenue > 0, ln(revenue), NULL) AS label"
    )
    history_stats = daily_df.selectExpr(
        "count(label) AS days",
        f"avg(double(revenue)) FILTER (WHERE age BETWEEN {horizon} AND {3 * horizon - 1}) AS mean",
    ).first()
    baseline = F.lit(history_stats["mean"] or 0.0)
    if history_stats["days"]:
        predictions_df = _forecast_from_calendar(
            daily_df, horizon, history_stats["days"]
        )
    else:
        predictions_df = daily_df.withColumn("forecast", baseline)
    holdout_df = predictions_df.where(F.col("age") < horizon)
    return evaluate(
        holdout_df.selectExpr("full_date", "revenue AS actual", "forecast"),
        model_mae=F.expr("avg(abs(forecast - actual))"),
        baseline_mae=F.avg(F.abs(baseline - F.col("actual"))),
        training_rows=F.lit(history_stats["days"]),
    )


def forecast_product_demand(
    mart: Mart, horizon: int = HORIZON_DAYS
) -> EvaluationResult:
    """Forecast each product's units for the last `horizon` days from its earlier sales.

    A single regression is fitted across all products, using monthly, quarterly, yearly and
    lifetime sales rates to predict the previous horizon. Errors are reported as RMSLE. The
    baseline is `previous_units`, which is used as a fallback for the model only if no product has
    enough history to train on.
    """
    sales = with_age(
        mart.lines().select("product_id", "order_date", "units"), "order_date"
    )
    train_df, metrics = materialize_measured(
        _build_demand_features(sales, 2 * horizon, horizon), rows=F.count("*")
    )
    holdout_df = _build_demand_features(sales, horizon, horizon)
    if metrics["rows"]:
        predictions_df = (
            _build_ridge_regression(metrics["rows"]).fit(train_df).transform(holdout_df)
        )
    else:
        predictions_df = holdout_df.withColumn(
            "prediction", _log_scale("previous_units")
        )

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(
            F.avg((_log_scale(prediction_col) - _log_scale("actual_units")) ** 2)
        )

    forecast_sql = "greatest(expm1(prediction), 0D) AS forecast"
    return evaluate(
        predictions_df.selectExpr(
            "product_id", "previous_units", "actual_units", forecast_sql
        ),
        model_rmsle=rmsle("forecast"),
        baseline_rmsle=rmsle("previous_units"),
        training_rows=F.lit(metrics["rows"]),
    )


def _forecast_from_calendar(
    daily_df: DataFrame, horizon: int, training_rows: int
) -> DataFrame:
    """Regress log revenue on calendar features, then adjust for recent level and promotions."""
    weekdays = [
        F.expr(f"if(dayofweek(full_date) = {n}, {_WEEKDAY_SCALE}, 0)")
        for n in range(1, 8)
    ]
    years = F.col("age") / _DAYS_PER_YEAR
    angles = [
        years * (math.tau * harmonic)
        for harmonic in range(1, _YEARLY_FOURIER_ORDER + 1)
    ]
    features = [*weekdays, years, *map(F.sin, angles), *map(F.cos, angles)]
    daily_df = daily_df.select("*", feature_vector(features))
    predictions_df = (
        _build_ridge_regression(training_rows)
        .fit(daily_df.where("label IS NOT NULL"))
        .transform(daily_df)
    )

    # Holdout days have no label, so their residual is null.
    residual = F.col("label") - F.col("prediction")
    level_shift = F.median(F.when(F.col("age") < 2 * horizon, residual)).over(
        Window.partitionBy()
    )
    day_of_year_window = Window.partitionBy(F.dayofyear("full_date"))
    is_recurring_promotion = (F.count(residual).over(day_of_year_window) > 1) & (
        F.min(residual).over(day_of_year_window) > math.log(_PROMOTION_FACTOR)
    )
    promotion_effect = F.when(
        is_recurring_promotion, F.avg(residual).over(day_of_year_window)
    )
    return predictions_df.withColumn(
        "forecast",
        F.exp(F.col("prediction") + or_zero(level_shift) + or_zero(promotion_effect)),
    )


def _build_demand_features(
    sales: DataFrame, cutoff_age: int, horizon: int
) -> DataFrame:
    """Build features from sales aged `cutoff_age` or more, with labels from the next horizon."""
    lookback_days = (horizon, 91, 364)
    product_stats = (
        sales.withColumn("age", F.col("age") - cutoff_age)
        .groupBy("product_id")
        .agg(
            F.expr(
                f"sum(units) FILTER (WHERE age BETWEEN {-horizon} AND -1) AS actual_units"
            ),
            F.expr(
                f"sum(units) FILTER (WHERE age BETWEEN 0 AND {horizon - 1}) AS previous_units"
            ),
            *(
                F.expr(
                    f"count_if(age BETWEEN 0 AND {days - 1}) / {days} AS rate_{days}"
                )
                for days in set(lookback_days)
            ),
            F.expr("count_if(age >= 0) AS lines"),
            F.max("age").alias("on_sale"),
        )
        .where("on_sale >= 0")
        .fillna(0, ["actual_units", "previous_units"])
    )
    rates = [
        *(F.col(f"rate_{days}") for days in lookback_days),
        F.expr(f"lines / (on_sale + {horizon})"),
    ]
    return product_stats.select(
        "product_id",
        "previous_units",
        "actual_units",
        feature_vector(
            [_log_scale("previous_units"), *(F.log1p(r * horizon) for r in rates)]
        ),
        _log_scale("actual_units").alias("label"),
    )


def _log_scale(units_col: str) -> Column:
    return F.expr(f"log1p(greatest({units_col}, 0))")


def _build_ridge_regression(training_rows: int) -> LinearRegression:
    """Build a single-pass ridge regression whose regularization weakens with more training rows."""
    return LinearRegression(
        solver="normal", regParam=_PRIOR_ROWS / training_rows, standardization=False
    )
