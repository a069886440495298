"""The network of reviewers and connected components against plain Python."""

import random

import pytest
from conftest import data_folder

from reviewlens import jobs
from reviewlens.operators.graph import connected_components
from reviewlens.plans import network
from reviewlens.sources import tables as T


def groups(nodes, edges):
    """The smallest node that each node is connected with."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def expected(profiles):
    users = [u for u, _ in profiles]
    names = {u: {f.strip(" ") for f in (friends or "").split(",")} & set(users) - {u} for u, friends in profiles}
    named_by = {u: [v for v in users if u in names[v]] for u in users}
    score = dict.fromkeys(users, 1.0)
    for _ in range(10):
        score = {u: 0.15 + 0.85 * sum(score[v] / len(names[v]) for v in named_by[u]) for u in users}
    community = groups(users, [(u, f) for u in users for f in names[u]])
    sizes = list(community.values())
    return {u: (len(names[u]), len(named_by[u]), pytest.approx(score[u]), community[u], sizes.count(community[u])) for u in users}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_network_of_the_tables(spark, name):
    profiles = [(r.user_id, r.friends) for r in T.reviewers(spark, data_folder(name)).collect()]
    assert {r[0]: tuple(r)[1:] for r in jobs.reviewer_network(spark, data_folder(name)).collect()} == expected(profiles)


def test_made_up_profiles(spark):
    profiles = [("a", "b, c ,b,a,nobody"), ("b", "None"), ("c", None), ("d", ""), ("e", "f"), ("f", "e"), ("É", "f,F"), ("F", "d")]
    rows = network.reviewer_network(spark.createDataFrame(profiles, "user_id string, friends string")).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected(profiles)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000), 200)
    edges = [*zip(chain, chain[1:]), *((2000, 3000 + i) for i in range(300)), (5000, 5000), (5001, 5002), (5002, 5001), (5001, 5002)]
    rng.shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == groups({n for e in edges for n in e if e[0] != e[1]}, [e for e in edges if e[0] != e[1]])
