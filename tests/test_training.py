"""Training learns planted structure, keeps the best epoch and resumes after a stop."""

import datetime as dt
import os
import random

import pytest

from likewise.operators import neighbors as N
from likewise.plans import training as T


@pytest.fixture(scope="module")
def planted(spark):
    # made-up reviews: four disjoint groups of ten businesses; user n likes six of group n mod 4
    rnd = random.Random(0)
    rows = []
    for n in range(2000):
        g = n % 4
        for b in rnd.sample(range(10), 6):
            rows.append((f"r{n}-{b}", f"u{n:05d}", f"g{g}b{b}", 5, dt.datetime(2020, 1, 1), "text"))
    reviews = spark.createDataFrame(
        rows, "review_id string, user_id string, business_id string, stars int, date timestamp, text string")
    return T.prepare(reviews, 100)


def test_learns_planted_communities(planted):
    params, head = T.fresh_model(planted, 5, 42)
    result = T.fit(planted, params, head, 5, epochs=3, steps_per_epoch=4)
    metrics = result.metrics.orderBy("epoch").collect()
    assert len(metrics) == 3 and metrics[-1].val_loss < metrics[0].val_loss
    best = min(metrics, key=lambda m: (m.val_loss, m.epoch))
    assert result.best_epoch == best.epoch
    ranked = N.knn_exact(T.published_vectors(result.params), 5).collect()
    same = sum(r.business_id[:2] == r.neighbor_id[:2] for r in ranked) / len(ranked)
    assert same >= 0.6  # chance is 9/39


def test_blocks_learn_planted_communities_with_an_update_for_every_batch(planted):
    params, head = T.fresh_model(planted, 5, 42)
    one, four = (T.fit(planted, params, head, 5, epochs=3, blocks=n) for n in (1, 4))
    assert one.head.t == (one.best_epoch + 1) * planted.split.batches("train", 100)
    by_batch = T.fit(planted, params, head, 5, epochs=3, steps_per_epoch=planted.split.batches("train", 100))
    losses = [min(m.val_loss for m in fit.metrics.collect()) for fit in (one, four, by_batch)]
    assert losses[0] <= losses[2] * 1.02
    assert losses[1] <= losses[2] * 1.15  # blocks of ten businesses see few examples at a time
    for fit in (one, four):
        ranked = N.knn_exact(T.published_vectors(fit.params), 5).collect()
        assert sum(r.business_id[:2] == r.neighbor_id[:2] for r in ranked) / len(ranked) >= 0.6


def test_written_tables_follow_the_blocks_and_old_ones_are_removed(planted, monkeypatch):
    written, dropped = [], []
    write, drop = T.K.write_scratch, T.K.drop_scratch
    monkeypatch.setattr(T.K, "write_scratch", lambda df, path, **o: written.append(path) or write(df, path, **o))
    for module in (T, T.K):
        monkeypatch.setattr(module, "drop_scratch", lambda spark, path: dropped.append(path) or drop(spark, path))
    params, head = T.fresh_model(planted, 5, 42)
    result = T.fit(planted, params, head, 5, epochs=2, blocks=3)
    assert len(written) == 2 * (1 + 3)
    assert len(set(written) - set(dropped)) <= 2  # the last and the best parameters
    assert result.params.count() == 2 * planted.items.size


def test_shares_of_a_large_cell_are_averaged(planted):
    params, head = T.fresh_model(planted, 5, 42)
    cells = T.K.write_cells(T.examples(planted).where("split = 'train'"), 2)
    whole, _, _ = T.K.train_epoch(params, cells, head, 2, 100, 5)
    shared, merged, _ = T.K.train_epoch(params, cells, head, 2, 100, 5, share=100)
    assert shared.count() == whole.count() == 2 * planted.items.size
    assert merged.t < head.t + planted.split.batches("train", 100)  # shares of a cell ran side by side


def test_an_epoch_writes_vectors_only_where_examples_need_them(planted, monkeypatch):
    written, write = [], T.K.write_scratch
    monkeypatch.setattr(T.K, "write_scratch", lambda df, path, **o: written.append(write(df, path, **o)) or written[-1])
    monkeypatch.setattr(T.K, "drop_scratch", lambda spark, path: None)
    params, head = T.fresh_model(planted, 5, 42)
    examples = T.examples(planted).where("split = 'train' and batch_id = 0")
    cells = T.K.write_cells(examples, 10)
    trained, _, _ = T.K.train_epoch(params, cells, head, 10, 100, 5)
    assert trained.count() == 2 * planted.items.size
    moved = sum(table.where("side != 'head'").count() for table in written[1:])
    assert moved <= 2 * trained.count() + 2 * examples.count()  # not ten times all vectors


def test_resume_continues_after_last_saved_epoch(planted, workdir):
    state = os.path.join(workdir, "state")
    params, head = T.fresh_model(planted, 5, 7)
    first = T.fit(planted, params, head, 5, epochs=2, steps_per_epoch=2, seed=7, state_dir=state)
    again = T.fit(planted, params, head, 5, epochs=3, steps_per_epoch=2, seed=7, state_dir=state)
    straight = T.fit(planted, params, head, 5, epochs=3, steps_per_epoch=2, seed=7)
    a = [tuple(r) for r in first.metrics.orderBy("epoch").collect()]
    b = [tuple(r) for r in again.metrics.orderBy("epoch").collect()]
    c = [tuple(r) for r in straight.metrics.orderBy("epoch").collect()]
    assert b[:2] == a and len(b) == 3
    assert [pytest.approx(x, rel=1e-9) for x in b[2]] == list(c[2])


def test_resume_after_a_save_cut_off_midway(planted, workdir, monkeypatch):
    state = os.path.join(workdir, "state")
    params, head = T.fresh_model(planted, 5, 7)
    write = T.write_text_file

    def stop_at_second_epoch(spark, path, content):
        if "epoch=00001" in path:
            raise InterruptedError
        write(spark, path, content)

    monkeypatch.setattr(T, "write_text_file", stop_at_second_epoch)
    with pytest.raises(InterruptedError):
        T.fit(planted, params, head, 5, epochs=2, steps_per_epoch=1, seed=7, state_dir=state)
    monkeypatch.setattr(T, "write_text_file", write)
    resumed = T.fit(planted, params, head, 5, epochs=2, steps_per_epoch=1, seed=7, state_dir=state)
    assert [m.epoch for m in resumed.metrics.orderBy("epoch").collect()] == [0, 1]


def test_empty_split_is_rejected(spark, sf001):
    from likewise.jobs import common
    data = T.prepare(common.reviews(spark, sf001), 100)
    params, head = T.fresh_model(data, 5, 42)
    with pytest.raises(ValueError, match="no complete training batch"):
        T.fit(data, params, head, 5)
