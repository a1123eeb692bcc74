"""Item sets bought together."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlytics.session import checkpoint_base


def _combinations(items: Column, k: int) -> Column:
    """All k-element combinations of a sorted array, as arrays, in order.

    Built from ``sequence`` and ``transform`` so it runs inside the JVM: the
    combinations of positions i1 < i2 < ... < ik are enumerated by nested
    index ranges.
    """
    n = F.size(items)

    def level(depth: int, prev: Column | None, chosen: list[Column]) -> Column:
        start = F.lit(0) if prev is None else prev + 1
        stop = n - (k - depth)
        if depth == k - 1:
            return F.transform(F.sequence(start, stop),
                               lambda i: F.array(*[items[c] for c in chosen], items[i]))
        return F.flatten(F.transform(F.sequence(start, stop),
                                     lambda i: level(depth + 1, i, chosen + [i])))

    return F.when(n >= k, level(0, None, [])).otherwise(F.array())


def basket_contents(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct basket contents and how many baskets hold exactly that content.

    Each basket is reduced to its sorted set of distinct items, then identical
    contents are counted together.  Both steps combine map-side; the second
    makes everything after it independent of the number of baskets.
    """
    sets = df.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("__items"))
    return sets.groupBy("__items").agg(F.count("*").alias("__baskets"))


def item_sets(df: DataFrame, basket: str, item: str, k: int) -> DataFrame:
    """Every k-set of distinct items with the number of baskets holding it.

    The k-sets are generated once per distinct basket content, weighted by how
    many baskets share it, never by joining the line table to itself or by
    expanding every basket.  A content of n items yields C(n, k) sets, and n is
    bounded by the product catalogue.
    """
    contents = basket_contents(df, basket, item)
    weighted = contents.select(F.explode(_combinations(F.col("__items"), k)).alias("__set"), "__baskets")
    return weighted.groupBy("__set").agg(F.sum("__baskets").alias("__count"))


def top_item_set(df: DataFrame, basket: str, item: str, k: int, names: Sequence[str],
                 count_name: str) -> DataFrame:
    """The k-set held by the most baskets; ties go to the smallest set."""
    counted = item_sets(df, basket, item, k).withColumnRenamed("__count", count_name)
    best = counted.orderBy(F.desc(count_name), *[F.col("__set")[i] for i in range(k)]).limit(1)
    return best.select(*[F.col("__set")[i].alias(name) for i, name in enumerate(names)], count_name)


def commonest_triple(contents: DataFrame, items: str, weight: str, names: Sequence[str],
                     first_pairs: int = 256) -> DataFrame:
    """The three items that most baskets hold together; ties go to the smallest names.

    ``contents`` has distinct ``items`` in an array and the number of baskets that hold
    just these as ``weight``.  No triple is commoner than its rarest pair.  So the best
    triple with one of the commonest pairs gives a bound, and only pairs that reach it are
    extended: large baskets are never expanded into all their triples.  No row without
    a basket of three items.
    """
    held = F.array_sort(items)
    checkpoint_base(contents.sparkSession)
    baskets = contents.select(F.xxhash64(held).alias("basket"), held.alias("items"), F.col(weight).alias("n")) \
        .where(F.size("items") > 2).checkpoint()
    paired = baskets.select("basket", "n", F.explode(_combinations(F.col("items"), 2)).alias("pair"))
    pairs = paired.groupBy("pair").agg(F.sum("n").alias("held"))

    def triples(chosen: DataFrame) -> DataFrame:
        """Triples with one of the chosen pairs; some come once for each such pair."""
        rows = paired.join(chosen.select("pair"), "pair").select("basket", "pair").join(baskets, "basket")
        return rows.select("pair", "n", F.explode("items").alias("third")) \
            .where(~F.array_contains("pair", F.col("third"))).groupBy("pair", "third").agg(F.sum("n").alias("n"))

    bound = triples(pairs.orderBy(F.desc("held"), "pair").limit(first_pairs)).agg(F.max("n")).scalar()
    found = triples(pairs.where(F.col("held") >= bound)) \
        .select(F.array_sort(F.array_append("pair", F.col("third"))).alias("set"), "n")
    best = found.orderBy(F.desc("n"), "set").limit(1)
    return best.select(*[F.col("set")[i].alias(name) for i, name in enumerate(names)], F.col("n").alias(weight))


def association_rules(baskets: DataFrame, items: str, min_support: float, min_confidence: float) -> DataFrame:
    """Rules from a set of items to one more item, of every size.

    ``baskets`` has one row per basket with its array of distinct ``items``,
    which may be empty.  Frequent sets are grown from distributed pattern trees,
    so sets that are not frequent are never listed.  Both limits are lowered by
    a hair for that search and then compared exactly, as fractions of counts.
    """
    def reaches(part: Column, whole: Column, least: float) -> Column:
        limit = Fraction(str(least))
        wide = lambda x, factor: x.cast("decimal(19,0)") * F.lit(factor).cast("decimal(19,0)")
        return wide(part, limit.denominator) >= wide(whole, limit.numerator)

    hair = 1 - 1e-9
    model = FPGrowth(itemsCol=items, minSupport=min_support * hair, minConfidence=min_confidence * hair).fit(baskets)
    total = baskets.agg(F.count("*")).scalar()
    counted = model.associationRules.withColumn("total", total).withColumn(
        "transactions", F.round(F.col("support") * F.col("total")).cast("long"))
    return (counted.where(reaches(F.col("transactions"), F.col("total"), min_support))
            .where(reaches(F.col("transactions"), F.round(F.col("transactions") / F.col("confidence")), min_confidence))
            .select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                    "transactions", "support", "confidence", "lift"))
