"""Products that are ordered together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift.

    Lines without a product or with no positive quantity don't count, and several lines
    of one product in an order count once.  ``lift`` is the number of shared orders over
    the number expected if both products were ordered independently.
    """
    baskets = materialize(
        lines.where("product_id is not null and quantity > 0").select("order_id", "product_id")
        .repartition("order_id").distinct(), "baskets")
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    one, other = (baskets.select("order_id", F.col("product_id").alias(c)) for c in ("product_a", "product_b"))
    pairs = (one.join(other, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * orders / expected).alias("lift"))
