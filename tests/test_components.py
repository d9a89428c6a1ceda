"""Connected components against a brute-force union-find."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tiffin.operators import connected_components
from tiffin.plans.bundles import product_copurchase_components
from tiffin.sources import load_table


def union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_chain_and_isolated_vertices(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (5, 5)]
    edges = spark.createDataFrame(chain, "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in range(1, 41)] + [(100,), (101,), (500,)], "id bigint")
    got = {r.id: r.component for r in connected_components(edges, vertices).collect()}
    assert got == union_find(chain, [r.id for r in vertices.collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copurchase_components(spark, data_root, folder):
    purchases = load_table(spark, f"{data_root}/{folder}", "purchases")
    used = [r for r in purchases.collect() if r.product_id is not None and r.purchase_date is not None]
    baskets = defaultdict(set)
    for r in used:
        baskets[(r.user_id, r.purchase_date)].add(r.product_id)
    edges = [(a, b) for items in baskets.values() for a in items for b in items if a < b]
    expected = union_find(edges, {r.product_id for r in used})
    got = {r.product_id: r.component_id for r in product_copurchase_components(purchases).collect()}
    assert got == expected
