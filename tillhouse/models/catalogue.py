"""Registry of models evaluated on held-out data, mapping each name to a function of an extract."""

from __future__ import annotations

from collections.abc import Callable

from tillhouse.models.categories import suggest_categories
from tillhouse.models.customers import predict_repeat_purchase
from tillhouse.models.evaluation import EvaluationResult
from tillhouse.models.forecasts import forecast_daily_sales, forecast_product_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.sources.extract import Extract
from tillhouse.warehouse.mart import ExtractMart

MODELS: dict[str, Callable[[Extract], EvaluationResult]] = {
    "daily-sales": lambda extract: forecast_daily_sales(ExtractMart(extract)),
    "product-demand": lambda extract: forecast_product_demand(ExtractMart(extract)),
    "repeat-purchase": lambda extract: predict_repeat_purchase(extract.orders),
    "suggestions": lambda extract: recommend_products(ExtractMart(extract)),
    "categories": lambda extract: suggest_categories(extract.products),
}
