"""Basket analysis: which dishes are ordered together, from the items of invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that mark an item as complimentary; they don't belong to the dish's name.
COURTESY = ("INVITA", "INVITADO")


def product_name(description: F.Column) -> F.Column:
    """Description in upper case, with points and commas as spaces and without courtesy words."""
    words = F.split(F.regexp_replace(F.upper(description), "[.,]", " "), r"\s+")
    return F.array_join(F.filter(words, lambda w: (w != "") & ~w.isin(*COURTESY)), " ")


def dish_pairs(items: DataFrame) -> DataFrame:
    """Pairs of products that share an invoice, with support, confidence both ways and lift.

    Pairs are formed within one invoice, whose length a bill bounds, and are counted before the shuffle.
    """
    named = items.select("document_name", product_name(F.col("description")).alias("product")).filter(F.col("product") != "")
    invoices = named.groupBy("document_name").agg(F.array_sort(F.collect_set("product")).alias("products"))
    single = invoices.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    after = invoices.select("products", F.posexplode("products").alias("at", "product_a"))
    after = after.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    pairs = after.groupBy("product_a", "product_b").agg(F.count("*").alias("n_both"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    total = F.lit(float(invoices.count()))
    return pairs.select("product_a", "product_b", "n_both", "n_a", "n_b", (F.col("n_both") / total).alias("support"),
                        (F.col("n_both") / F.col("n_a")).alias("confidence_ab"), (F.col("n_both") / F.col("n_b")).alias("confidence_ba"),
                        (F.col("n_both") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))
