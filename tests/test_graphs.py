"""Graph jobs against direct computations on the collected input."""

import numpy as np
import pytest

from clientele.operators import graphs
from clientele.plans import web
from tests.compare import sql_rows

PURCHASE_PAIRS = """
WITH h AS (SELECT fullVisitorId, unnest(hits) AS h FROM sessions),
p AS (SELECT fullVisitorId, h.eCommerceAction.action_type AS a, unnest(h.product) AS p FROM h)
SELECT DISTINCT fullVisitorId, p.v2ProductName FROM p WHERE a = '6' AND p.v2ProductName IS NOT NULL
"""

TRANSITIONS = """
WITH h AS (SELECT row_number() OVER () AS sid, unnest(hits) AS h FROM sessions),
s AS (SELECT sid, h.hitNumber AS n, h.page.pagePath AS path FROM h),
t AS (SELECT path AS src, lead(path) OVER (PARTITION BY sid ORDER BY n) AS dst FROM s)
SELECT src, dst, count(*) FROM t WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
"""


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_visitor = {}
    for visitor, product in pairs:
        find(product)
        by_visitor.setdefault(visitor, []).append(product)
    for products in by_visitor.values():
        for other in products[1:]:
            a, b = find(products[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    return {p: (min(ms), len(ms)) for ms in members.values() for p in ms}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_components_match_union_find(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, pairs = sql_rows(data_dir, PURCHASE_PAIRS)
    expected = _union_find_components(pairs)
    got = {r.product: (r.component, r.component_size)
           for r in graphs.product_copurchase_components(web._sessions(spark, data_dir)).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # A path a-b-c-d-e through distinct visitors needs several rounds to settle.
    edges = spark.createDataFrame(
        [("v1", "e"), ("v1", "d"), ("v2", "d"), ("v2", "c"), ("v3", "c"), ("v3", "b"),
         ("v4", "b"), ("v4", "a"), ("v5", "x")], "visitor string, node string")
    got = {r.node: (r.component, r.component_size)
           for r in graphs.connected_components(edges).collect()}
    assert got == {**{k: ("a", 5) for k in "abcde"}, "x": ("x", 1)}


def _dense_page_rank(nodes, edges, damping=0.85):
    index = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(index)
    w = np.zeros((n, n))
    for src, dst, weight in edges:
        w[index[src], index[dst]] += weight
    out = w.sum(axis=1)
    m = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 1.0 / n)
    a = np.eye(n) - damping * m.T
    rank = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return {node: rank[i] for node, i in index.items()}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_page_rank_matches_linear_solve(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, nodes = sql_rows(data_dir, """SELECT DISTINCT h.page.pagePath FROM
        (SELECT unnest(hits) AS h FROM sessions) WHERE h.page.pagePath IS NOT NULL""")
    _, edges = sql_rows(data_dir, TRANSITIONS)
    expected = _dense_page_rank([r[0] for r in nodes], edges)
    got = {r.page_path: r.rank
           for r in graphs.page_transition_rank(web._sessions(spark, data_dir)).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9


def test_long_path_with_falling_names_settles(spark):
    from clientele.operators.graphs import smallest_reachable

    # the smallest name is at one end; the others fall towards the far end
    names = [0, *range(1000, 0, -1)]
    links = spark.createDataFrame(list(zip(names, names[1:])), "a long, b long")
    assert {(r.node, r.label) for r in smallest_reachable(links).collect()} == {(n, 0) for n in names}
