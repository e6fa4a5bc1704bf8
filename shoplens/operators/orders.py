"""Orders: which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n_per_group


def bought_together(actions: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """For each catalogue product, the ``n`` other ones that most orders hold as well, ties by id.

    An order is an action with a list of ordered products; an id listed twice in it counts once,
    and products missing from the catalogue take no rank. ``confidence`` is the share of the
    product's orders that also hold the related one.

    Equal orders are counted before pairs are made, and a pair is counted once for both of its
    products. A product paired with itself counts its orders, so the log is read once."""
    baskets = (
        actions.where(F.col("order_product_ids").isNotNull())
        .groupBy(F.array_sort(F.array_distinct("order_product_ids")).alias("ids"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    firsts = baskets.select("ids", "orders", F.posexplode("ids").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("ids", F.col("at") + 1, F.size("ids"))).alias("b"), "orders")
    counted = pairs.groupBy("a", "b").agg(F.sum("orders").alias("pair_count"))
    one_way = F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id"))
    other_way = F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id"))
    both = counted.select("pair_count", F.inline(F.when(F.col("a") == F.col("b"), F.array(one_way)).otherwise(F.array(one_way, other_way))))
    names = products.select("product_id", "product_name")
    related = products.select(F.col("product_id").alias("related_product_id"), F.col("product_name").alias("related_product_name"))
    known = both.join(names, "product_id").join(related, "related_product_id")
    own = F.when(F.col("product_id") == F.col("related_product_id"), F.col("pair_count"))
    shared = known.withColumn("orders", F.max(own).over(Window.partitionBy("product_id"))).where("product_id <> related_product_id")
    ranked = top_n_per_group(shared, ["product_id"], [F.col("pair_count").desc(), F.col("related_product_id").asc()], n)
    return ranked.select(
        "product_id", "product_name", "related_product_id", "related_product_name", "rank", "pair_count",
        (F.col("pair_count") / F.col("orders")).alias("confidence"),
    )
