"""Predict categories for products that match no keyword rule, training on those that do."""

from __future__ import annotations

from itertools import chain

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rules import (
    CATEGORY_RULES,
    DEFAULT_CATEGORY,
    CategoryRules,
    categorize_product,
    contains_any,
    first_matching_label,
)
from tillhouse.models.evaluation import EvaluationResult, evaluate

_TEST_EVERY = 5
_NUM_HASH_FEATURES = 1 << 15


def suggest_categories(
    products: DataFrame, rules: CategoryRules = CATEGORY_RULES
) -> EvaluationResult:
    """Predict a `suggested_category` and its `confidence` for every product using naive Bayes.

    `split` is 'unlabelled' where no rule matches. Of the other products, every fifth id is 'test'
    and the rest are 'train'. Words that contain a rule keyword are excluded from the features,
    since the products that need a suggestion have none.
    """
    split = first_matching_label(
        [
            ("unlabelled", F.col("rule_category") == DEFAULT_CATEGORY),
            ("test", F.col("product_id") % _TEST_EVERY == 0),
        ],
        default="train",
    )
    features_df = products.select(
        "product_id",
        categorize_product("name", rules).alias("rule_category"),
        _feature_tokens(rules),
    ).withColumn("split", split)
    columns = [
        "product_id",
        "rule_category",
        "split",
        "suggested_category",
        "confidence",
    ]
    is_correct = "int(suggested_category = rule_category)"
    return evaluate(
        _classify(features_df).select(*columns),
        test_accuracy=F.expr(f"avg(if(split = 'test', {is_correct}, NULL))"),
        test_rows=F.expr("count_if(split = 'test')"),
    )


def _feature_tokens(rules: CategoryRules) -> Column:
    """Return the name's words that contain no keyword, plus a log-scale price bucket token."""
    keywords = list(chain.from_iterable(rules.values()))
    words = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"\S+"), 0
    )
    non_keywords = F.filter(
        F.array_distinct(words), lambda word: ~contains_any(word, keywords)
    )
    price_bucket = F.expr(
        "concat('price ', coalesce(floor(2 * log2(1 + abs(price))), -1))"
    )
    return F.array_append(non_keywords, price_bucket).alias("clues")


def _classify(features_df: DataFrame) -> DataFrame:
    is_training = F.col("split") == "train"
    category_rows = (
        features_df.where(is_training).select("rule_category").distinct().collect()
    )
    if not category_rows:
        return features_df.selectExpr(
            "*", "string(NULL) AS suggested_category", "double(NULL) AS confidence"
        )

    categories = F.lit(sorted(row.rule_category for row in category_rows))
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    hashed_df = hashing_tf.transform(features_df)
    label = F.array_position(categories, F.col("rule_category")) - 1
    model = NaiveBayes(smoothing=0.05).fit(
        hashed_df.where(is_training).withColumn("label", label)
    )
    return model.transform(hashed_df).withColumns(
        {
            "suggested_category": F.get(categories, F.col("prediction").cast("int")),
            "confidence": F.array_max(vector_to_array(F.col("probability"))),
        }
    )
