import pytest

from likewise.jobs import neighbors as J
from likewise.operators import neighbors as N

from .oracle import assert_same


def test_knn_exact_matches_brute_force_sql(spark, sf001):
    assert_same(J.knn_exact(spark, sf001), sf001, J.KNN_EXACT_SQL)


def test_neighbor_lists_match_sql(spark, sf001):
    assert_same(J.neighbor_lists(spark, sf001), sf001, J.NEIGHBOR_LISTS_SQL)


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "business_id string, embedding array<double>")


def test_ties_and_zero_vectors(spark):
    # small made-up vectors covering length, ties, negative cosines and a zero vector
    rows = [("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [1.0, 1.0]), ("d", [0.0, 1.0]),
            ("e", [-1.0, 0.0]), ("z", [0.0, 0.0])]
    got = {}
    for r in N.knn_exact(_vectors(spark, rows), k=2, cells=2).collect():
        got.setdefault(r.business_id, []).append((r.rank, r.neighbor_id, round(r.cosine, 4)))
    lists = {k: [n for _, n, _ in sorted(v)] for k, v in got.items()}
    assert lists == {"a": ["b", "c"], "b": ["a", "c"], "c": ["a", "b"], "d": ["c", "a"],
                     "e": ["d", "z"], "z": ["a", "b"]}


def brute_force(rows, k):
    import math
    out = {}
    for a, va in rows:
        cands = []
        for b, vb in rows:
            if a == b:
                continue
            na = math.sqrt(sum(x * x for x in va))
            nb = math.sqrt(sum(x * x for x in vb))
            c = 0.0 if na == 0 or nb == 0 else sum(x * y for x, y in zip(va, vb)) / (na * nb)
            cands.append((-round(c, 9), b))
        out[a] = [b for _, b in sorted(cands)[:k]]
    return out


@pytest.mark.parametrize("cells,seed", [(1, 0), (3, 1), (7, 2), (20, 3)])
def test_exact_search_equals_brute_force_on_random_vectors(spark, cells, seed):
    import random
    rnd = random.Random(seed)
    # made-up vectors: random directions, a few zero vectors and exact duplicates
    rows = [(f"v{i:03d}", [rnd.gauss(0, 1) for _ in range(4)]) for i in range(120)]
    rows += [("zero1", [0.0] * 4), ("zero2", [0.0] * 4), ("dup", list(rows[5][1]))]
    got = {}
    for r in N.knn_exact(_vectors(spark, rows), k=5, cells=cells, probes=1).collect():
        got.setdefault(r.business_id, []).append((r.rank, r.neighbor_id))
    got = {k: [n for _, n in sorted(v)] for k, v in got.items()}
    assert got == brute_force(rows, 5)


def test_approximate_lists_are_full(spark):
    # made-up vectors: small groups far apart, so that one cell holds fewer than k others
    rows = [(f"{g}{i}", [float(g == d) + i / 100 for d in range(6)]) for g in range(6) for i in range(2)]
    rows += [(f"wide{i}", [float(i + 1)] * 6) for i in range(3)]
    found = N.knn_approx(_vectors(spark, rows), k=5, cells=6, probes=1).groupBy("business_id").count().collect()
    assert {r.business_id: r["count"] for r in found} == {i: 5 for i, _ in rows}


def test_approx_recall_high(spark, sf001):
    row = J.ann_recall(spark, sf001).first()
    assert row.mean_recall >= 0.9


def test_approx_laws(spark, sf001):
    rows = J.knn_approx(spark, sf001).collect()
    by = {}
    for r in rows:
        assert r.business_id != r.neighbor_id
        by.setdefault(r.business_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in by.values())


def test_single_business_has_empty_list(spark):
    v = _vectors(spark, [("only", [1.0, 2.0])])
    lists = N.neighbor_lists(N.knn_exact(v), v).collect()
    assert [(r.business_id, r.recommended_business_ids) for r in lists] == [("only", [])]


def test_a_cell_returns_only_each_querys_best(spark):
    import random
    rnd = random.Random(4)
    # made-up vectors in one dense group, so that one cell would pair nearly all of them
    rows = [(f"n{i:04d}", [1.0 + rnd.gauss(0, 0.01), rnd.gauss(0, 0.01), 1.0]) for i in range(600)]
    index = N.build_index(_vectors(spark, rows), k=3, cells=1)
    index.shares = [4]
    first = index.members.selectExpr("business_id", "unit", "-2.0D AS _bar", "cell AS _cell")
    assert N._compare(first, index).count() == 600 * 3 * 4
    got = {}
    for r in N.search(index, 1, exact=True).collect():
        got.setdefault(r.business_id, []).append((r.rank, r.neighbor_id))
    assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == brute_force(rows, 3)
