"""Tests comparing connecting ticker pairs with all pairs that meet the overlap threshold."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support.rows import make_df
from tickertone.operators import overlap


def collect_edges(spark, ids_by_ticker, threshold):
    rows = [
        (ticker, message_id)
        for ticker, ids in ids_by_ticker.items()
        for message_id in ids
    ]
    membership_df = make_df(spark, rows, "ticker string, id bigint")
    edges = overlap.find_connecting_pairs(membership_df, "id", threshold).collect()
    return {tuple(sorted(edge)) for edge in edges}


def find_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("jaccard", [Fraction(1, 4), Fraction(1, 2)])
def test_edges_meet_threshold_and_preserve_connected_components(
    spark, monkeypatch, jaccard
):
    monkeypatch.setattr(overlap, "TILE_TICKERS", 5)
    rng, id_sets = random.Random(4), {}
    for i in range(600):
        base_id = 100 * (i // 12)
        frequent_ids = rng.sample(range(base_id, base_id + 4), rng.randint(2, 4))
        rare_ids = rng.sample(range(base_id + 4, base_id + 12), rng.randint(0, 3))
        exclusive_ids = range(-100 * i - rng.randint(0, 7), -100 * i)
        id_sets[f"t{i}"] = {*frequent_ids, *rare_ids, *exclusive_ids}
    qualifying_pairs = {
        (a, b)
        for a, b in combinations(sorted(id_sets), 2)
        if len(id_sets[a] & id_sets[b])
        >= max(3, jaccard * len(id_sets[a] | id_sets[b]))
    }
    edges = collect_edges(spark, id_sets, overlap.OverlapThreshold(3, jaccard))
    assert edges < qualifying_pairs
    assert find_components(edges) == find_components(qualifying_pairs)


def test_messages_shared_by_all_tickers_yield_star_graph(spark):
    ids_by_ticker = {f"t{i:04}": range(5) for i in range(3000)}
    edges = collect_edges(
        spark, ids_by_ticker, overlap.OverlapThreshold(3, Fraction(1, 200))
    )
    assert edges == {("t0000", ticker) for ticker in ids_by_ticker if ticker != "t0000"}
