import math

import pytest

from likewise.jobs import model as J
from likewise.operators import model as M
from likewise.operators.selection import stop_epoch

from .oracle import assert_same

CASES = [
    (J.init_vectors, J.INIT_VECTORS_SQL),
    (J.gather_vectors, J.GATHER_VECTORS_SQL),
    (J.pair_dot, J.PAIR_DOT_SQL),
    (J.pair_angular, J.PAIR_ANGULAR_SQL),
    (J.score_pairs, J.SCORE_PAIRS_SQL),
    (J.best_epoch, J.BEST_EPOCH_SQL),
    (J.target_vectors, J.TARGET_VECTORS_SQL),
    (J.checkpoint_roundtrip, J.CHECKPOINT_ROUNDTRIP_SQL),
    (J.warm_start, J.WARM_START_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_evaluate_batches_of_ten(spark, sf001):
    assert_same(J.evaluate_model(spark, sf001, batch_size=10), sf001, J.evaluate_model_sql(10))


def test_init_distribution(spark, sf001):
    rows = J.init_vectors(spark, sf001, width=5, seed=3).collect()
    values = [x for r in rows for x in r.vector]
    n = len(values)
    mean = sum(values) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in values) / (n - 1))
    assert n >= 1000 and abs(mean) < 4 / (5 * math.sqrt(n))
    assert abs(sd - 0.2) < 0.01
    assert abs(sum(abs(x) <= 0.2 for x in values) / n - 0.6827) < 0.03


def test_early_stop_matches_sequential_rule(spark, sf001):
    from likewise.sources.tables import read_table
    log = read_table(spark, sf001, "train_checkpoints").select("run_id", "epoch", "val_loss").distinct()
    by_run = {}
    for r in log.orderBy("run_id", "epoch").collect():
        by_run.setdefault(r.run_id, []).append(r.val_loss)
    for patience in (2, 5, 50):
        got = {r.run_id: r for r in J.early_stop(spark, sf001, patience).collect()}
        for run, losses in by_run.items():
            stop, best = stop_epoch(losses, patience)
            row = got[run]
            assert row.stopped == (stop is not None)
            assert row.last_epoch == (stop if stop is not None else len(losses) - 1)
            assert row.best_epoch == best


def test_early_stop_example(spark):
    from likewise.operators.selection import early_stop
    # the worked example: losses 0.70, 0.60, 0.65, 0.60, 0.50
    log = spark.createDataFrame([(1, e, v) for e, v in enumerate([0.70, 0.60, 0.65, 0.60, 0.50])],
                                "run_id long, epoch int, val_loss double")
    r = early_stop(log, 2).first()
    assert (r.last_epoch, r.stopped, r.best_epoch) == (3, True, 1)
    r = early_stop(log, 50).first()
    assert (r.last_epoch, r.stopped, r.best_epoch) == (4, False, 4)


def test_one_adam_step_matches_hand_computation(spark):
    params = spark.createDataFrame(
        [("input", 0, "a", [0.1, 0.2], [0.0, 0.0], [0.0, 0.0]),
         ("target", 1, "b", [0.3, -0.1], [0.0, 0.0], [0.0, 0.0]),
         ("input", 1, "b", [1.0, 1.0], [0.0, 0.0], [0.0, 0.0])],
        "side string, business_idx long, business_id string, vector array<double>, m array<double>, "
        "v array<double>")
    ex = spark.createDataFrame([("train", 0, 1, 1.0)],
                               "split string, business_input long, business_target long, label double")
    new, head = M.train_step(params, ex, M.Head(weight=0.5, bias=0.0), 2)
    got = {(r.side, r.business_idx): r.vector for r in new.collect()}
    assert got[("input", 0)] == pytest.approx([0.199996, 0.100013], abs=1e-6)
    assert got[("target", 1)] == pytest.approx([0.399987, -0.000006], abs=1e-6)
    assert got[("input", 1)] == pytest.approx([1.0, 1.0])
    assert head.weight == pytest.approx(0.599937, abs=1e-6)
    assert head.bias == pytest.approx(0.099999, abs=1e-6)


def test_gradients_match_finite_differences(spark):
    import numpy as np
    rng = np.random.default_rng(0)
    d = 3
    vin = rng.normal(size=(2, d)) * 0.5
    vtg = rng.normal(size=(2, d)) * 0.5
    w, b = 0.7, -0.2
    examples = [(0, 1, 1.0), (1, 0, 0.0), (0, 0, 1.0)]

    def loss(vi, vt, w_, b_):
        total = 0.0
        for i, j, y in examples:
            z = w_ * vi[i].dot(vt[j]) + b_
            p = 1 / (1 + math.exp(-z))
            total += -(y * math.log(p) + (1 - y) * math.log(1 - p))
        return total / len(examples)

    rows = [("input", i, f"b{i}", vin[i].tolist(), [0.0] * d, [0.0] * d) for i in range(2)]
    rows += [("target", i, f"b{i}", vtg[i].tolist(), [0.0] * d, [0.0] * d) for i in range(2)]
    params = spark.createDataFrame(rows, "side string, business_idx long, business_id string, "
                                         "vector array<double>, m array<double>, v array<double>")
    ex = spark.createDataFrame([("train", i, j, y) for i, j, y in examples],
                               "split string, business_input long, business_target long, label double")
    g = {(r.side, r.business_idx): r.g for r in M.gradients(ex, params, M.Head(weight=w, bias=b), d).collect()}
    n = g[("head", -1)][2]
    eps = 1e-6
    for i in range(2):
        for k in range(d):
            up, dn = vin.copy(), vin.copy()
            up[i, k] += eps
            dn[i, k] -= eps
            fd = (loss(up, vtg, w, b) - loss(dn, vtg, w, b)) / (2 * eps)
            assert g[("input", i)][k] / n == pytest.approx(fd, abs=1e-7)
    fd_w = (loss(vin, vtg, w + eps, b) - loss(vin, vtg, w - eps, b)) / (2 * eps)
    assert g[("head", -1)][0] / n == pytest.approx(fd_w, abs=1e-7)


def test_warm_start_rejects_width_mismatch(spark, sf001):
    with pytest.raises(ValueError, match="width"):
        J.warm_start(spark, sf001, width=8, run_id=None)


def test_restore_missing_model_fails(spark, workdir):
    from likewise.sources.model_store import load_model
    with pytest.raises(FileNotFoundError):
        load_model(spark, workdir + "/nothing-here")
