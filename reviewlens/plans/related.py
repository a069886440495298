"""Businesses that belong together: rivals nearby, and places that the same people have reviewed."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import category_items
from reviewlens.operators.relational import join_group_figures
from reviewlens.session import checkpointed, stored

EARTH_KM = 6371.0
#: Businesses of a cube that one task compares with its visitors.
BLOCK = 2000
#: Most active reviewers, whose businesses are compared by sets of these reviewers and not one by one.
BUSIEST = 8
#: Most parts that businesses are dealt into. The pairs of two parts are counted together, in one task.
PARTS = 64
#: Visits for which one more task makes and counts pairs.
VISITS = 10_000


def valid_position(latitude: Column, longitude: Column) -> Column:
    """Whether coordinates name a place; both 0 stands for unknown."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0)), F.lit(False))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two structs with latitude and longitude in radians."""
    def half_sine(angle: str) -> Column:
        sine = F.sin((F.col(f"{a}.{angle}") - F.col(f"{b}.{angle}")) / 2)
        return sine * sine

    across = F.cos(f"{a}.latitude") * F.cos(f"{b}.latitude") * half_sine("longitude")
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half_sine("latitude") + across)))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, stored, with numbers in column ``name`` that are in the order of business_id and take less room."""
    return checkpointed(rows.orderBy("business_id").withColumn(name, F.monotonically_increasing_id()))


def nearby_rivals(businesses: DataFrame, within_km: float = 5.0) -> DataFrame:
    """One row per open business with a category and a position: how many others of a shared category lie
    within ``within_km``, the nearest of them, their mean stars and how many are rated better.

    Space is cut into cubes as wide as the distance, which, unlike a grid of degrees, need no exception at the
    poles or the 180th meridian. A business visits its own cube and those around it. Crowded cubes are cut into
    blocks, so each task compares a bounded number of residents with their visitors.

    Rivals are summed up as they are found and never held, however many there are. So the sums hold nothing but
    numbers, and who is nearest is looked up afterwards by the distance.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    items = category_items("categories")
    places = numbered(businesses.where((F.col("is_open") == 1) & (F.size(items) > 0) & valid_position(F.col("latitude"), F.col("longitude"))).select(
        "business_id", latitude.alias("latitude"), longitude.alias("longitude"), "stars", items.alias("items")), "number")
    names = places.select("number", "business_id")
    places = places.select(F.struct("number", "latitude", "longitude", "stars", "items").alias("own"))
    edge = within_km * 1.001 / EARTH_KM  # a little more, for rounding
    axes = (F.cos("own.latitude") * F.cos("own.longitude"), F.cos("own.latitude") * F.sin("own.longitude"), F.sin("own.latitude"))
    places = checkpointed(places.select("own", *[F.floor(axis / edge).alias(name) for axis, name in zip(axes, "xyz")]))
    residents = places.select(F.struct(*"xyz").alias("cube"), F.col("own").alias("other"))
    around = F.array(*[F.struct(*[(F.col(name) + step).alias(name) for name, step in zip("xyz", steps)])
                       for steps in itertools.product((-1, 0, 1), repeat=3)])
    visits = places.select(F.explode(around).alias("cube"), "own")
    blocks = checkpointed(residents.groupBy("cube").agg(F.count("*").alias("residents"))
                          .withColumn("blocks", F.ceil(F.col("residents") / BLOCK)))
    settled = join_group_figures(residents, blocks, "residents").select(
        "cube", F.pmod(F.xxhash64("other.number"), "blocks").alias("block"), "other")
    visiting = join_group_figures(visits, blocks, "residents").select(
        "cube", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "own")

    tasks = places.count() // BLOCK + 1  # by the work, since the rows to shuffle are few

    def rivals(visiting: DataFrame, reach: Column) -> DataFrame:
        met = (visiting.repartition(tasks, "cube", "block").join(settled.repartition(tasks, "cube", "block"), ["cube", "block"])
               .where("own.number != other.number").withColumn("km", distance_km("own", "other")))
        return met.where(F.col("km") <= reach).where(F.arrays_overlap("own.items", "other.items"))

    summary = checkpointed(rivals(visiting, F.lit(within_km)).groupBy("own.number").agg(
        F.count("*").alias("rivals"), F.min("km").alias("nearest_km"), F.avg("other.stars").alias("rivals_avg_stars"),
        F.count_if(F.col("other.stars") > F.col("own.stars")).alias("better_rated")))
    reach = summary.select("number", "nearest_km")
    returning = stored(visiting.join(reach, F.col("own.number") == F.col("number")).drop("number"))
    nearest = (rivals(returning, F.col("nearest_km")).groupBy("own.number").agg(F.min("other.number").alias("nearest")))
    none = F.lit(0).cast("long")
    return (names.join(summary, "number", "left").join(nearest, "number", "left")
            .join(names.select(F.col("number").alias("nearest"), F.col("business_id").alias("nearest_id")), "nearest", "left")
            .select("business_id", F.coalesce("rivals", none).alias("rivals"), "nearest_id", "nearest_km", "rivals_avg_stars",
                    F.coalesce("better_rated", none).alias("better_rated")))


def first_rows(rows: DataFrame, keys: list[str], order: list[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows of each group with their ``rank``; Spark drops the others before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= n)


def likely_partners(audiences: DataFrame, n: int) -> DataFrame:
    """``one`` and ``other``: for each business the ones that could be among its ``n`` most similar through the
    busiest reviewers alone.

    ``audiences`` has business (a number), reviewers and busy, a bit for each of the busiest reviewers. Among businesses
    that share equally many of these with a business, the least reviewed are the most similar. So a few per set
    of busiest reviewers do for all businesses with that set, however many they are.
    """
    known = audiences.where(F.bit_count("busy") >= 2)
    order = ["reviewers", "business"]
    least = first_rows(known, ["busy"], order, n + 1).drop("rank")
    common = F.bit_count(F.col("own_busy").bitwiseAND(F.col("busy")))
    sets = known.select(F.col("busy").alias("own_busy")).distinct().withColumn("busy", F.explode(F.sequence(F.lit(0), F.lit(2 ** BUSIEST - 1))))
    chosen = first_rows(sets.where(common >= 2).join(least, "busy").withColumn("common", common), ["own_busy", "common"], order, n + 1)
    partners = chosen.select(F.col("own_busy").alias("set"), F.struct("business", "reviewers", "busy").alias("other"))
    return (known.select(F.struct("business", "reviewers", "busy").alias("one"), F.col("busy").alias("set"))
            .join(F.broadcast(partners), "set").where("one.business != other.business").select("one", "other"))  # at most n + 1 per two sets


def also_reviewed(reviews: DataFrame, businesses: DataFrame, top_n: int = 10) -> DataFrame:
    """business_id, other_id, shared_reviewers, similarity and rank: for every business the ``top_n`` others whose
    reviewers overlap most with its own, by the share of common reviewers among those of either. Two businesses
    need two common reviewers.

    Businesses are paired through each reviewer they share, but for the few busiest reviewers. Those may have
    reviewed almost everything, and pairing that would take quadratic time; they are counted by comparing bits.
    Pairs are by far the most rows, and their number grows faster than that of the reviews. So they are made where
    they are counted and never shuffled: what travels are the businesses of each reviewer by part, at most once for
    each part. There are only as many parts as keep all tasks busy, and never more than ``PARTS``. Pairs hold only
    numbers; business ids are put back in the result.
    """
    visits = checkpointed(reviews.select("user_id", "business_id").where("user_id is not null").distinct()
                          .join(businesses.select("business_id"), "business_id", "left_semi"))
    busiest = visits.groupBy("user_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "user_id").limit(BUSIEST)
    number = F.row_number().over(Window.orderBy(F.desc("n"), "user_id"))  # of a handful of rows
    bits = busiest.select("user_id", F.pow(F.lit(2), number - 1).cast("int").alias("bit"))
    marked = checkpointed(visits.join(F.broadcast(bits), "user_id", "left"))
    audiences = numbered(marked.groupBy("business_id").agg(
        F.count("*").alias("reviewers"), F.coalesce(F.bit_or("bit"), F.lit(0)).alias("busy")), "business")
    rest = join_group_figures(marked.where("bit is null").select("business_id", "user_id"), audiences, "reviewers").select(
        "user_id", F.struct("business", "reviewers", "busy").alias("own"))

    tasks = visits.count() // VISITS + 1  # by the work, since the rows to shuffle are few
    parts = min(PARTS, math.ceil(math.sqrt(8 * tasks)))  # two pairs of parts or more for each task that counts

    def part(business: str) -> Column:
        return F.pmod(F.xxhash64(business), F.lit(parts)).alias("part")

    lists = rest.repartition(tasks, "user_id").groupBy("user_id", part("own.business")).agg(F.collect_list("own").alias("own")).select("user_id", F.struct("part", "own").alias("one"))
    met = (lists.join(lists.withColumnRenamed("one", "other"), "user_id")
           .where((F.col("one.part") < F.col("other.part")) | (F.col("one.part") == F.col("other.part")) & (F.size("one.own") > 1)))
    sides = [F.struct(part(f"{side}.business"), F.array(side).alias("own")) for side in ("one", "other")]
    likely = likely_partners(audiences, top_n).select(F.least(*sides).alias("one"), F.greatest(*sides).alias("other"))
    dealt = (met.select("one", "other", F.lit(1).alias("met")).union(likely.select("one", "other", F.lit(0)))
             .select((F.col("one.part") * parts + F.col("other.part")).alias("parts"), F.col("one.own").alias("ones"), F.col("other.own").alias("others"), "met")
             .repartition(2 * tasks, "parts"))
    pairs = (dealt.select("parts", "met", "others", F.explode("ones").alias("one")).select("parts", "met", "one", F.explode("others").alias("other"))
             .where((F.col("parts") % (parts + 1) != 0) | (F.col("one.business") < F.col("other.business")))  # within a part, both orders meet
             .groupBy("parts", F.col("one.business").alias("a"), F.col("other.business").alias("b"),
                      F.bit_count(F.col("one.busy").bitwiseAND(F.col("other.busy"))).alias("busy"),
                      (F.col("one.reviewers") + F.col("other.reviewers")).alias("visits"))
             .agg(F.sum("met").alias("met"))
             .withColumn("shared_reviewers", F.col("met") + F.col("busy")).where("shared_reviewers >= 2"))
    directions = F.array(*[F.struct(F.col(x).alias("business"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    rows = pairs.select(F.inline(directions), "shared_reviewers",
                        (F.col("shared_reviewers") / (F.col("visits") - F.col("shared_reviewers"))).alias("similarity"))
    best = first_rows(rows, ["business"], [F.desc("similarity"), F.desc("shared_reviewers"), "other"], top_n)
    names = audiences.select("business", "business_id")
    return (best.join(names, "business").join(names.select(F.col("business").alias("other"), F.col("business_id").alias("other_id")), "other")
            .select("business_id", "other_id", "shared_reviewers", "similarity", "rank"))
