"""Product sub-category classification from product names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import arg_max
from tallyhouse.sources.scratch import materialize


def predict_sub_categories(lines: DataFrame, held_out: Column) -> DataFrame:
    """Return each named product's most frequent name and sub-category, and its predicted one.

    Each word in a name votes for the sub-categories it appears in, weighted by the squared share
    of its occurrences in each. A distinctive word such as "stapler" thus outweighs many generic
    ones. Products matching `held_out` are scored but excluded from training. A name with no known
    words falls back to the most frequent sub-category.
    """
    products = materialize(
        _most_frequent_values(lines).withColumn("held_out", held_out)
    )
    training = products.filter(~col("held_out") & isnotnull("sub_category"))
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}]+"), 0)
    word = explode(array_distinct(words)).alias("word")

    share = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    votes = materialize(
        training.select(word, col("sub_category").alias("label"))
        .groupBy("word", "label")
        .count()
        # Decimal sums are order-independent, so identical names get identical predictions.
        .select("word", "label", (share * share).cast("decimal(8, 7)").alias("vote"))
    )
    predictions = (
        null_safe_join(products.select("product_id", word), votes, ["word"], "inner")
        .groupBy("product_id", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(arg_max("label", "votes").alias("prediction"))
    )
    majority_class = (
        training.groupBy("sub_category").count().agg(arg_max("sub_category", "count"))
    )
    return products.join(predictions, "product_id", "left").select(
        *products.columns,
        coalesce("prediction", majority_class.scalar()).alias("predicted_sub_category"),
    )


def _most_frequent_values(lines: DataFrame) -> DataFrame:
    attributes = ["product_name", "sub_category"]
    return (
        lines.dropna(subset="product_id")
        .unpivot("product_id", attributes, "attribute", "value")
        .groupBy("product_id", "attribute", "value")
        .count()
        .groupBy("product_id")
        .agg(
            *[
                arg_max(when(col("attribute") == name, col("value")), "count").alias(
                    name
                )
                for name in attributes
            ]
        )
        .dropna(subset="product_name")
    )
