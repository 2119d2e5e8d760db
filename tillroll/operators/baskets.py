"""Market-basket analysis: baskets from receipt lines, frequent itemsets (FP-Growth),
association rules with multi-item consequents, top rules and the product graph."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import materialize


def build_baskets(lines: DataFrame, basket_col: str = "receipt_id", item_col: str = "product_id") -> DataFrame:
    """(receipt_id, items): the distinct non-null products of each receipt, ascending.

    A product scanned twice counts once; receipts without any product are absent.
    """
    return (
        lines.filter(F.col(item_col).isNotNull())
        .groupBy(F.col(basket_col).alias("receipt_id"))
        .agg(F.array_sort(F.collect_set(item_col)).alias("items"))
    )


def frequent_items(baskets: DataFrame, min_support: float) -> DataFrame:
    """The products in at least ``min_support`` of the baskets, by a plain count."""
    n = baskets.select(F.count(F.lit(1))).scalar()
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.filter(_at_least(F.col("baskets"), min_support, n)).select("item")


def basket_matrix(baskets: DataFrame, items: list[int]) -> DataFrame:
    """Receipt x product booleans over a caller-given product list: one column
    ``product_<id>`` per product, true when the receipt holds it."""
    return baskets.select(
        "receipt_id", *[F.array_contains("items", F.lit(i)).alias(f"product_{i}") for i in items]
    )


def _at_least(count: Column, share: float, total: Column) -> Column:
    """count >= share * total, decided in exact decimal arithmetic."""
    return count.cast(T.DecimalType(38, 0)) >= F.lit(Decimal(str(share))) * total.cast(T.DecimalType(38, 0))


def frequent_itemsets(
    baskets: DataFrame, min_support: float = 0.01, partitions: int | None = None
) -> DataFrame:
    """(itemset, baskets, support) for every product set in at least ``min_support``
    of the baskets, of any size, decided exactly.

    FP-Growth mines a hair below the threshold so float rounding cannot drop a
    set that sits exactly on it; the exact count test then keeps the right ones.
    """
    n = baskets.select(F.count(F.lit(1))).scalar()
    fp = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(baskets.select("items"))
    found = model.freqItemsets.select(
        F.array_sort("items").alias("itemset"), F.col("freq").cast("bigint").alias("baskets")
    )
    # FP-Growth's itemsets are recomputed on every use; the rule joins read
    # them several times, so they are computed once and saved.
    return materialize(
        found.filter(_at_least(F.col("baskets"), min_support, n)).select(
            "itemset", "baskets", (F.col("baskets") / n.cast("double")).alias("support")
        )
    )


def association_rules(itemsets: DataFrame, n_baskets: Column | int, min_confidence: float = 0.1) -> DataFrame:
    """Every rule A -> C with A, C non-empty, disjoint and A u C a frequent itemset.

    support = n(S)/n, confidence = n(S)/n(A) (kept when >= min_confidence,
    exactly), lift = n(S)*n / (n(A)*n(C)), so a rule and its mirror tie exactly.

    Consequents grow one item at a time, in ascending order. Moving an item from A to C can
    only lower the confidence, so a rule below the threshold is not grown further and no
    itemset is ever expanded into all its splits.
    """
    n = n_baskets if isinstance(n_baskets, Column) else F.lit(n_baskets)
    counts = itemsets.select("itemset", "baskets")
    antecedent_counts = counts.toDF("antecedents", "n_a")
    grown = itemsets.filter(F.size("itemset") >= 2).select(
        F.col("itemset").alias("antecedents"), F.expr("cast(array() as array<bigint>)").alias("consequents"), F.col("baskets").alias("n_s")
    )
    levels = []
    for _ in range((itemsets.agg(F.max(F.size("itemset"))).first()[0] or 0) - 1):
        moved = grown.filter(F.size("antecedents") >= 2).select(
            "antecedents", "consequents", "n_s", F.explode("antecedents").alias("item")
        )
        ascending = (F.size("consequents") == 0) | (F.col("item") > F.element_at(F.col("consequents"), F.greatest(F.size("consequents"), F.lit(1))))
        moved = moved.filter(F.coalesce(ascending, F.lit(True))).select(
            F.array_remove("antecedents", F.col("item")).alias("antecedents"), F.array_append("consequents", F.col("item")).alias("consequents"), "n_s"
        )
        confident = moved.join(antecedent_counts, "antecedents").filter(_at_least(F.col("n_s"), min_confidence, F.col("n_a")))
        levels.append(materialize(confident))
        if levels[-1].isEmpty():
            break
        grown = levels[-1].drop("n_a")
    if not levels:
        levels = [grown.join(antecedent_counts, "antecedents")]
    rules = reduce(DataFrame.unionByName, levels).join(counts.toDF("consequents", "n_c"), "consequents")
    return rules.select(
        "antecedents",
        "consequents",
        (F.col("n_s") / n.cast("double")).alias("support"),
        (F.col("n_s") / F.col("n_a").cast("double")).alias("confidence"),
        ((F.col("n_s").cast("double") * n.cast("double")) / (F.col("n_a").cast("double") * F.col("n_c").cast("double"))).alias(
            "lift"
        ),
    )


def rule_order() -> list[Column]:
    """Lift descending, then confidence descending, then both sides ascending."""
    return [F.desc("lift"), F.desc("confidence"), F.asc("antecedents"), F.asc("consequents")]


def top_rules(rules: DataFrame, k: int = 5) -> DataFrame:
    """The k rules with the highest lift, ties by confidence then by the two sides;
    ranked 1..k. Only k rows per task survive the sort."""
    top = rules.orderBy(*rule_order()).limit(k)
    # At most k rows remain: sort them once in one array and number them.
    ordered = top.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("lift")).alias("_l"),
                    (-F.col("confidence")).alias("_c"),
                    "antecedents",
                    "consequents",
                    "support",
                    "confidence",
                    "lift",
                )
            )
        ).alias("_rules")
    )
    return ordered.select(F.posexplode("_rules").alias("_pos", "r")).select(
        (F.col("_pos") + 1).cast(T.IntegerType()).alias("rank"),
        "r.antecedents",
        "r.consequents",
        "r.support",
        "r.confidence",
        "r.lift",
    )


def decode_rules(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids of both rule sides replaced by names, order and length kept; an id
    with several names takes the smallest, an unknown id becomes ``Product <id>``."""
    sides = rules.select(
        "rank", F.lit("antecedents").alias("side"), F.posexplode("antecedents").alias("pos", "product_id")
    ).unionByName(
        rules.select("rank", F.lit("consequents").alias("side"), F.posexplode("consequents").alias("pos", "product_id"))
    )
    names = (
        products.join(sides.select("product_id").distinct(), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.min("name").alias("name"))
    )
    named = sides.join(names, "product_id", "left").withColumn(
        "name", F.coalesce(F.col("name"), F.concat(F.lit("Product "), F.col("product_id").cast("string")))
    )
    regrouped = named.groupBy("rank").agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == "antecedents", F.struct("pos", "name")))).alias("_a"),
        F.array_sort(F.collect_list(F.when(F.col("side") == "consequents", F.struct("pos", "name")))).alias("_c"),
    )
    return rules.select("rank", "support", "confidence", "lift").join(regrouped, "rank").select(
        "rank",
        F.transform("_a", lambda s: s["name"]).alias("antecedents"),
        F.transform("_c", lambda s: s["name"]).alias("consequents"),
        "support",
        "confidence",
        "lift",
    )


def rule_graph_edges(named_rules: DataFrame) -> DataFrame:
    """(src, dst, weight, label): an edge from each antecedent name to each consequent
    name; a repeated edge keeps the lowest lift; label is the weight to 2 decimals."""
    pairs = named_rules.select(F.explode("antecedents").alias("src"), "consequents", "lift").select(
        "src", F.explode("consequents").alias("dst"), "lift"
    )
    return pairs.groupBy("src", "dst").agg(F.min("lift").alias("weight")).withColumn(
        "label", F.format_string("%.2f", F.col("weight"))
    )


def rule_graph_degrees(edges: DataFrame) -> DataFrame:
    """(node, degree, size): edges leaving plus entering (a loop counts twice);
    display size 3000 + 1000 * degree."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.groupBy("node").agg(F.count(F.lit(1)).cast("bigint").alias("degree")).withColumn(
        "size", (F.lit(3000) + F.lit(1000) * F.col("degree")).cast("bigint")
    )
