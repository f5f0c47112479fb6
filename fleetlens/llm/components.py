"""Connected groups of similar items, without comparing all pairs of a crowded bucket."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``m``, the smallest v of each u, or u itself if smaller."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest.select("u", F.least("u", "m").alias("m")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the smallest id reachable, for every end of a link (a, b).

    Alternating large-star and small-star steps rehang each node below its smallest
    neighbour until nothing changes, which takes a logarithmic number of steps even on long chains.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        n, total = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if (n, total) == before or not n:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("group_id")).union(
                pairs.select("v", "v").distinct())
        before = n, total
        both = pairs.union(pairs.select("v", "u"))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_smallest(large)
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v")
        pairs = stored(small.distinct(), "components")


def _shared_keys(rows: DataFrame) -> DataFrame:
    """The rows (id, key) whose key others share, with the ``first`` of these ids and their number ``n``.

    The row of the first id itself is left out.
    """
    same = Window.partitionBy("key")
    found = rows.select("key", "id", F.min("id").over(same).alias("first"), F.count("*").over(same).alias("n"))
    return stored(found.where("id <> first"), "buckets")


def similar_groups(items: DataFrame, near: Callable[[Column, Column], Column],
                   confirm: Callable[[DataFrame], DataFrame],
                   search: Callable[[DataFrame], DataFrame] | None = None,
                   keys: Sequence[Column | str] = ("keys",)) -> DataFrame:
    """Groups of items connected by confirmed links, as ``id`` and ``group_id`` (its smallest id).

    ``items`` has a unique ``id``, ``keys`` (an array of longs; similar items share one) and a
    ``sketch``.  ``near`` compares two sketches cheaply, ``confirm`` keeps the pairs (a, b) that are
    truly linked.  Items without a link are not returned.

    In a bucket of items that share a key, all are first compared with the smallest one.  Those
    that this connects need no comparison among themselves, so afterwards only the strays of a
    bucket are compared with its other groups.  A large group of copies thus costs one comparison
    for each member and key, and no pair that could join two groups is left out.

    Strays are compared by their sketches, or found by ``search``.  It gets the items of all buckets
    with strays (``id``, ``group``, ``stray`` and ``family``, the smallest id that shared keys lead to) and
    returns every pair (a, b) of a family that may be linked, is not in one group and has a stray.

    Many keys can be given as several arrays in ``keys``.  Each array is handled on its own, so that the
    pairs to compare take no more room than those of one array.
    """
    sketches = items.select("id", "sketch")

    def sketched(pairs: DataFrame) -> DataFrame:
        a, b = (sketches.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
        return pairs.join(b, "b").join(a, "a").where(near(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b")

    shared, pairs = [], []
    for part in keys:
        shared.append(_shared_keys(items.select("id", F.explode(part).alias("key"))))
        with_first = shared[-1].select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
        pairs.append(stored(sketched(with_first), "pairs"))
    links = stored(confirm(stored(reduce(DataFrame.union, pairs).distinct(), "pairs")), "links")
    groups = connected_components(links)

    group_of = groups.select("id", "group_id")
    first_group = groups.select(F.col("id").alias("first"), F.col("group_id").alias("first_group"))

    def members_of(buckets: DataFrame) -> DataFrame:
        return (buckets.where("n > 2").join(group_of, "id", "left").join(first_group, "first", "left")
                .select("key", "first", "id", F.coalesce("group_id", "id").alias("group"),
                        (F.coalesce("group_id", "id") != F.coalesce("first_group", "first")).alias("stray")))

    if search:
        members = stored(members_of(reduce(DataFrame.union, shared)), "buckets")
        if members.where("stray").isEmpty():
            return groups
        others = members.join(members.where("stray").select("key").distinct(), "key", "left_semi")
        families = connected_components(others.select(F.col("first").alias("a"), F.col("id").alias("b")))
        people = others.groupBy("id", "group").agg(F.max("stray").alias("stray"))
        across = search(people.join(families.withColumnRenamed("group_id", "family"), "id"))
    else:
        found = []
        for buckets in shared:
            members = members_of(buckets).join(sketches, "id").drop("first")
            x, y = members.where("stray").alias("x"), members.alias("y")
            both = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group"))
                          & (~F.col("y.stray") | (F.col("x.id") < F.col("y.id")))
                          & near(F.col("x.sketch"), F.col("y.sketch")))
            found.append(stored(both.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs"))
        across = reduce(DataFrame.union, found).distinct()
    return connected_components(links.union(confirm(stored(across, "pairs"))))
