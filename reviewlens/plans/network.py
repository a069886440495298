"""The social network of reviewers, from the friend lists of their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.graph import connected_components
from reviewlens.operators.relational import join_group_figures
from reviewlens.session import checkpointed

BASE, PASSED_ON = 0.15, 0.85


def friend_lists(reviewers: DataFrame) -> DataFrame:
    """user_id and friends: the distinct other users with a profile whom a user names, for users who name any."""
    names = F.array_distinct(F.transform(F.split("friends", ","), lambda name: F.trim(name)))
    named = reviewers.select("user_id", F.explode(names).alias("friend")).where("friend != user_id")
    known = named.join(reviewers.select(F.col("user_id").alias("friend")), "friend", "left_semi")
    return known.groupBy("user_id").agg(F.collect_list("friend").alias("friends"))


def influence(lists: DataFrame, rounds: int) -> DataFrame:
    """user_id, named_by and influence of every user whom another one names.

    Everyone starts with an influence of 1. In each round users keep a base and get most of the influence of
    those who name them, who share theirs equally among their friends. The lists are shuffled once for all
    rounds, since every round joins them on the same key; only sums per user move between rounds.
    """
    received = None
    for _ in range(rounds):
        if received is None:
            shares = lists.withColumn("share", 1 / F.size("friends"))
        else:
            own = BASE + PASSED_ON * F.coalesce("received", F.lit(0.0))
            shares = lists.join(received, "user_id", "left").withColumn("share", own / F.size("friends"))
        received = shares.select(F.explode("friends").alias("user_id"), "share").groupBy("user_id").agg(
            F.sum("share").alias("received"), F.count("*").alias("named_by"))
    return received.select("user_id", "named_by", (BASE + PASSED_ON * F.col("received")).alias("influence"))


def reviewer_network(reviewers: DataFrame, rounds: int = 10) -> DataFrame:
    """One row per reviewer: friends_named and named_by (users with a profile), influence after ``rounds``, and
    the community of users connected by any chain of friends, known by its smallest user_id, with its size."""
    lists = checkpointed(friend_lists(reviewers))
    communities = connected_components(lists.select("user_id", F.explode("friends").alias("friend")))
    sized = join_group_figures(communities, communities.groupBy("component").agg(F.count("*").alias("community_size")), "community_size")
    return (reviewers.select("user_id").join(lists, "user_id", "left").join(influence(lists, rounds), "user_id", "left")
            .join(sized.withColumnRenamed("node", "user_id"), "user_id", "left").select(
                "user_id", F.coalesce(F.size("friends"), F.lit(0)).cast("long").alias("friends_named"),
                F.coalesce("named_by", F.lit(0)).alias("named_by"), F.coalesce("influence", F.lit(BASE)).alias("influence"),
                F.coalesce("component", "user_id").alias("community"), F.coalesce("community_size", F.lit(1)).alias("community_size")))
