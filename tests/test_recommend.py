"""Recommendations: nothing that was reviewed before, and better than the most popular businesses."""

import random

import numpy as np
from conftest import data_folder

from reviewlens import jobs
from reviewlens.plans import recommend
from reviewlens.sources import tables as T

REVIEW = "review_id string, user_id string, business_id string, stars double"


def test_every_reviewer_gets_ten_new_businesses(spark):
    folder = data_folder("odd")
    listed = {r.business_id for r in T.businesses(spark, folder).collect()}
    seen = {}
    for r in T.reviews(spark, folder).collect():
        if r.business_id in listed:
            seen.setdefault(r.user_id, set()).add(r.business_id)
    reviewed = set.union(*seen.values())
    got = {}
    for r in jobs.recommend_businesses(spark, folder).collect():
        got.setdefault(r.user_id, {})[r.rank] = r.business_id
    assert set(got) == {u for u, b in seen.items() if reviewed - b}
    for user, ranks in got.items():
        assert sorted(ranks) == list(range(1, min(10, len(reviewed - seen[user])) + 1)) and len(set(ranks.values())) == len(ranks)
        assert not seen[user] & set(ranks.values()) and set(ranks.values()) <= listed


def made_up_tastes():
    """Reviewers who like one half of the businesses and dislike the other; some businesses are much more popular."""
    rng = random.Random(5)
    businesses = list(range(60))
    for user in range(300):
        for business in set(rng.choices(businesses, [60 / (b + 3) for b in businesses], k=15)):
            likes = business % 2 == user % 2
            yield f"{user}-{business}", f"u{user}", f"b{business}", float(rng.choice([4, 5] if likes else [1, 2]))


def test_held_out_ratings(spark):
    rows = list(made_up_tastes())
    held_out = random.Random(6).sample(rows, 600)
    businesses = spark.createDataFrame([(f"b{b}",) for b in range(60)], "business_id string")
    ratings = recommend.mean_ratings(spark.createDataFrame([r for r in rows if r not in set(held_out)], REVIEW), businesses)
    as_numbers = ["int(substr(user_id, 2)) as user", "int(substr(business_id, 2)) as business"]
    model = recommend.fit_tastes(ratings.selectExpr(*as_numbers, "float(rating) as rating"))
    judged = model.transform(spark.createDataFrame(held_out, REVIEW).selectExpr(*as_numbers, "stars")).dropna().collect()
    popular = {b: sum(r[2] == f"b{b}" for r in rows) for b in range(60)}

    def ranked_right(score):
        liked, other = (np.array([score(r) for r in judged if (r.stars > 3) == like]) for like in (True, False))
        return (liked[:, None] > other).mean()

    assert ranked_right(lambda r: r.prediction) > 0.9 > 0.6 > ranked_right(lambda r: popular[r.business])


def test_no_reviews(spark):
    empty = spark.createDataFrame([], REVIEW)
    assert recommend.recommend_businesses(empty, spark.createDataFrame([("b",)], "business_id string")).isEmpty()
