"""Level-wise frequent itemset mining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, count_if, lit, xxhash64

from casemill.operators.merge import union_all
from casemill.operators.pairs import DEFAULT_CHUNK_SIZE, generate_pairs_within_groups
from casemill.runtime import stored

_EXTENDABLE_ITEMSET_COLUMNS = ["basket", "support", "flagged", "stem"]


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_support`` baskets.

    ``basket_items`` has one row per ``basket`` and ``item``, with a basket-level ``flag``. The
    result has the sorted ``items``, their ``support`` and the count of ``flagged`` baskets.

    At each level a basket keeps only its frequent itemsets, with one row per candidate extension.
    An item is pruned unless it also extended the parent itemset to a frequent one. Identical
    baskets are deduplicated into one weighted basket, and no basket is collected into an array.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    basket_items = basket_items.join(frequent_items, "item", "left_semi")
    fingerprint = {
        name: bit_xor(xxhash64(lit(name), "item")) for name in ("left", "right")
    }
    distinct_baskets = (
        basket_items.groupBy("basket", "flag")
        .agg(
            count("*").alias("items"),
            *[expr.alias(name) for name, expr in fingerprint.items()]
        )
        .filter("items > 1")
        .groupBy(*fingerprint)
        .agg(
            F.min("basket").alias("basket"),
            count("*").alias("support"),
            count_if("flag").alias("flagged"),
        )
    )
    weighted = basket_items.join(distinct_baskets, "basket").withColumn(
        "stem", F.slice(array("item"), 1, 0)
    )
    candidates = stored(weighted.select(*_EXTENDABLE_ITEMSET_COLUMNS, "item"))

    frequent_by_level = []
    while True:
        extended = stored(extend(candidates))
        support_counts = extended.groupBy("stem", "item").agg(
            F.sum("support").alias("support"), F.sum("flagged").alias("flagged")
        )
        frequent_by_level.append(
            stored(support_counts.filter(col("support") >= min_support))
        )
        if frequent_by_level[-1].isEmpty():
            itemsets = union_all(frequent_by_level)
            return itemsets.selectExpr(
                "array_append(stem, item) AS items", "support", "flagged"
            )
        candidates = extended.join(frequent_by_level[-1], ["stem", "item"], "left_semi")


def extend(candidates: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Append each candidate to its prefix (``stem``) and pair it with every greater ``item``.

    Large baskets are split into tiles to distribute the expansion across tasks.
    """
    return generate_pairs_within_groups(
        candidates, _EXTENDABLE_ITEMSET_COLUMNS, "item", chunk_size
    ).selectExpr(
        "basket",
        "support",
        "flagged",
        "array_append(stem, lesser) AS stem",
        "greater AS item",
    )
