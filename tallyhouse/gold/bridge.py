"""Year-over-year sales bridge (price-volume variance analysis)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, year

from tallyhouse.functions.money import total_cents
from tallyhouse.operators.filters import drop_nulls

_GROUP_COLUMNS = ("category", "sub_category", "order_year")


def build_sales_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each sub-category's year-over-year change in sales into its components.

    For a product sold in both years, `volume_effect` is the change in units at the prior year's
    average price, and `price_effect` is the remaining change, including discounts. Other products
    count as new or dropped. The components reconcile to the cent. Only lines with a product, a
    date, sales and at least one unit are included, and a sub-category needs such lines in both years.
    """
    product_totals = (
        drop_nulls(lines, "product_id", "order_date", "sales", "quantity")
        .filter("quantity >= 1")
        .withColumn("order_year", year("order_date"))
        .groupBy(*_GROUP_COLUMNS, "product_id")
        .agg(total_cents("sales").alias("cents"), F.sum("quantity").alias("units"))
    )
    # Emit each product-year twice: for its own year, and as the baseline for the next year.
    year_over_year = (
        product_totals.withColumn("years_on", expr("explode(array(0, 1))"))
        .withColumn("order_year", expr("order_year + years_on"))
        .groupBy(*_GROUP_COLUMNS, "product_id")
        .agg(
            *[
                expr(
                    f"max(if(years_on = {year_offset}, {measure}, NULL)) AS {prefix}_{measure}"
                )
                for year_offset, prefix in enumerate(("new", "old"))
                for measure in ("cents", "units")
            ]
        )
        .withColumn(
            "volume", expr("round(old_cents * (new_units - old_units) / old_units)")
        )
    )
    components = {
        "prior_sales": "old_cents",
        "volume_effect": "volume",
        "price_effect": "new_cents - old_cents - volume",
        "new_products": "if(old_cents IS NULL, new_cents, 0)",
        "dropped_products": "if(new_cents IS NULL, -old_cents, 0)",
        "total_sales": "new_cents",
    }
    return (
        year_over_year.groupBy(*_GROUP_COLUMNS)
        .agg(
            *[
                expr(f"zeroifnull(sum({cents})) / 100 AS {name}")
                for name, cents in components.items()
            ],
            expr("count(old_cents) > 0 AND count(new_cents) > 0 AS sold_in_both"),
        )
        .filter("sold_in_both")
        .drop("sold_in_both")
    )
