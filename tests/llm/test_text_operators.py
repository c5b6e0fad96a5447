"""Each text operator against a plain restatement, on small rows that include odd ones."""

import hashlib
import os
import pickle
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from likewise.llm import (benchmark_hits, bpe, license_scan, near_copies, repeated_passages, secrets, toxicity)
from likewise.llm.license_rules import ANCHORS, signature_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    extra = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, f"doc_id bigint, text string{extra}")


def plain_words(text):
    return WORD.findall((text or "").translate(UPPER))


def sentence(start, count):
    return " ".join(f"w{start + i}x" for i in range(count))


def test_benchmark_hits_equal_a_scan_of_all_positions(spark):
    items = [(1, sentence(0, 20)), (2, "Short item, ü!"), (3, None), (4, " ... "), (5, sentence(0, 20)), (None, "lone null id")]
    texts = [None, "", "???", sentence(0, 13), sentence(0, 12), "a " + sentence(5, 15).upper() + " short ITEM ü ü",
             "short item ü short item ü", sentence(0, 20) * 2, "x lone null id y", sentence(100, 2000) + " " + sentence(3, 14)]
    docs = frame(spark, texts, items=["clash"] * len(texts))
    found = benchmark_hits.with_hit_counts(benchmark_hits.find_items(
        docs, spark.createDataFrame(items, "item_id bigint, text string"), block_chars=150))
    for row in found.collect():
        words, hit, named = plain_words(texts[row.doc_id]), set(), set()
        for item, text in items:
            own = plain_words(text)
            n = min(13, len(own))
            for a in range(len(own) - n + 1) if n else ():
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == own[a:a + n]:
                        hit |= set(range(b, b + n))
                        named |= {str(item)} - {"None"}
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(named))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_bpe_equals_the_tokenizers_library(spark):
    texts = [None, "", " ", "Hello  world\n\n x", "<|endoftext|>a <|endoftext|>", "aaaaaaaaaaaaaa !!!???", "naïve 日本語 🤷🏽 ½ ١٢",
             "I'll DON'T we've", "\x00\x1c\x85\u2003y\t\t z", "word " * 3000, "ſẞ\u0301x"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), bpe.load_vocabulary(spark, path)
    for row in bpe.decode(bpe.encode(frame(spark, texts), vocabulary), vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.tokens) // 4}I", row.tokens)) == ids
        assert row.decoded == (texts[row.doc_id] or "")


def test_hexadecimal_secrets_are_whole_long_runs_and_short_ones_are_no_matches():
    rule = next(r for r in secrets.RULES if r.kind == "hex")
    assert not rule.regex.search("a faded decade of cafe beef " + "0123456789abcdef" + "abcdef0" + "G")
    # made-up runs of 22 to 60 letters, some with a neighbour that ends them
    text = "é ".join("0a1b2c3d4e5f" * 5 + sign for sign in " Ag-") + " ".join("fedcba9876543210ab" + "0" * n for n in range(4, 9))
    runs = [m.span() for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
    assert len(runs) == 7 and secrets.scan_rows([b"", text.encode()], (rule,)) == [[], [("hex", *r) for r in runs]]


def test_secrets_equal_plain_expressions(spark):
    # made-up credentials
    texts = [None, "", "Password = 'abc12' token:abcdef12 API_KEY=\"Zz/+=.-9\"", "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15,
             "0123456789abcdef01234567 0123456789abcdef0123456", "é secret=" + "f" * 30 + " x", "paſsword=abcdefgh",
             "ghp_" + "a1" * 18, "passwd: a passwd: bcdefg", "x" * 50_000 + " token=abcdefgh"]
    shown = {r.doc_id: r.secrets for r in secrets.find_secrets(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = []
        for k, rule in enumerate(secrets.RULES):
            expected += [(m.start(), k, m.end()) for m in rule.regex.finditer(text or "")
                         if len(m.group(rule.group)) >= rule.least]
        assert [(s.start, s.kind, s.end) for s in shown[i]] == [
            (a, secrets.RULES[k].kind, b) for a, k, b in sorted(expected)]
    assert [s.kind for s in shown[2]] == ["assign", "assign"] and [s.kind for s in shown[5]] == ["assign", "hex"]
    masked = secrets.find_secrets(frame(spark, texts)).select(
        "doc_id", secrets.masked(F.col("text"), F.col("secrets")).alias("m")).collect()
    assert {r.doc_id: r.m for r in masked}[5] == "é [secret] x" and masked[0].m is None and masked[1].m == ""


def test_no_part_of_a_private_key_survives_masking(spark):
    # made-up keys
    lines = [hashlib.sha512(bytes([i])).hexdigest()[:64].replace("0", "+").replace("a", "Q") for i in range(5)] + ["Zm9vYmE="]
    body = "\n".join(lines)
    named = "-----{} RSA PRIVATE KEY-----"
    begin, end = named.format("BEGIN"), named.format("END")
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0011223344556677\n\n"
    block = "-----{} PGP PRIVATE KEY BLOCK-----"
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\n{headers}{body}\n{end}", f"{begin}\n{body}", f"{begin}\n{headers}{body}",
            f"{begin}\n{body}\n{end}".replace("\n", "\\n"), f"{begin} {' '.join(lines)}",
            f"{block.format('BEGIN')}\nVersion: 1\n\n{body}\n=Ab3d\n{block.format('END')}",
            f"{block.format('BEGIN')}\n\n{body}\n=Ab3d"]
    texts = [f"before {key}\nafter it" for key in keys] + [f"{keys[2]}\nplain words\n{keys[0]} end", f"{begin} opens a key"]
    found = secrets.find_secrets(frame(spark, texts)).select(
        "doc_id", secrets.masked(F.col("text"), F.col("secrets")).alias("m")).collect()
    shown = {r.doc_id: r.m for r in found}
    assert [shown[i] for i in range(len(keys))] == ["before [secret]\nafter it"] * len(keys)
    assert shown[len(keys)] == "[secret]\nplain words\n[secret] end"
    assert shown[len(keys) + 1] == "[secret] opens a key"


def test_licenses(spark):
    texts = [None, "", "Released under the MIT License.", "MIT license, mit LICENSE; apache-license",
             "SPDX-License-Identifier: MPL-2.0", "CC BY-NC 4.0", "the mit licenses", "x " * 40_000 + "GNU General Public License v3"]
    rows = {r.doc_id: r for r in license_scan.find_licenses(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = plain_words(text)
        places = sorted((a, label) for label, phrase in (("gpl", "gnu general public license"), ("apache", "apache license"),
                                                         ("cc-by", "cc by"), ("mit", "mit license"))
                        for a in range(len(words)) if words[a:a + len(phrase.split())] == phrase.split())
        assert rows[i].n_words == len(words)
        assert sorted((h.start, h.label) for h in rows[i].phrase_hits) == places
    assert [(h.label, h.start, h.end) for h in rows[2].license_hits] == [("mit", 0, 5)]
    assert [h.label for h in rows[4].license_hits] == ["mpl-2.0"]
    assert [h.label for h in rows[5].license_hits] == ["cc-by-nc"]
    assert [h.label for h in rows[7].license_hits] == ["gpl-3.0"]


def test_short_license_names(spark):
    named = {"Licensed under GPLv3": "gpl-3.0", "licensed under Apache 2.0.": "apache-2.0", "released under MIT": "mit",
             "see GPL-3.0": "gpl-3.0", "GPLv3 license": "gpl-3.0", "CC0 1.0": "cc0", "available under the GNU GPL v2": "gpl-2.0",
             "Apache 2.0 license": "apache-2.0", "LGPL-2.1+": "lgpl-2.1", "BSD-3-Clause": "bsd-3-clause", "MIT license": "mit",
             "distributed under the MPL 2.0": "mpl-2.0", "published under BSD": "bsd", "AGPLv3": "agpl-3.0",
             "a lecture at MIT": None, "Apache 2.0.55 was started": None, "EPL: 2-0 at home": None, "under the Apache": None}
    rows = license_scan.find_licenses(frame(spark, list(named))).collect()
    assert {list(named)[r.doc_id]: [h.label for h in r.license_hits] for r in rows} == {
        text: [label] if label else [] for text, label in named.items()}


def test_license_rules_hold_their_keywords():
    rules = signature_rules()
    assert len(rules) > 200
    assert all(len(r.keyword) > 3 and any(a in r.pattern for a in ANCHORS) for r in rules)


def brute_groups(texts, k, share):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if common and share[1] * common >= share[0] * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("k,share", [(3, (90, 100)), (5, (80, 100))])
def test_near_copies_equal_brute_force(spark, monkeypatch, k, share):
    monkeypatch.setattr(near_copies, "PAIRED", 6)
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    base = sentence(0, 120).split()
    texts = [None, "", " \n", "one", "one", "Two words", "two  words", " ".join(base), " ".join(base).upper()]
    for i in range(30):
        changed = list(base)
        for j in range(i % 7):
            changed[(17 * i + 41 * j) % 120] = f"new{i}v{j}"
        texts.append(" ".join(changed))
    texts += [sentence(1000 * i, 40) + " " + sentence(0, 25) for i in range(1, 12)]
    docs = frame(spark, texts, component_id=["clash"] * len(texts))
    found = near_copies.group_near_copies(docs, k=k, share=share).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(dict(enumerate(texts)), k, share)
    assert len(found) == len(texts)


def test_sketches_never_exceed_what_two_sets_do_not_share():
    draw = np.random.default_rng(5)
    for size, other in ((0, 3), (1, 1), (40, 50), (500, 620), (3000, 3000)):
        pool = np.unique(draw.integers(1 << 63, size=size + other, dtype=np.uint64))
        a, b = pool[:size], pool[len(pool) // 4:len(pool) // 4 + other]
        row = np.repeat([0, 1], [len(a), len(b)])
        maps = near_copies.sketches(np.concatenate((a, b)), row, np.array([len(a), len(b)]))
        width = min(map(len, maps))
        one, two = (near_copies.folded(m, width) for m in maps)
        apart = int(np.bitwise_count(one ^ two).sum())
        assert apart <= len(np.setxor1d(a, b)) and apart % 2 == (len(a) + len(b)) % 2


def test_repeated_passages(spark):
    passage = sentence(0, 51)
    texts = [sentence(1000, 90), f"{sentence(2000, 37)} {passage}\n{sentence(3000, 11)}", None, "", "short",
             f"{sentence(4000, 5)} {passage} {sentence(5000, 70)}", sentence(6000, 49), sentence(7000, 500)]
    found = {r.doc_id: r for r in repeated_passages.find_repeats(frame(spark, texts)).collect()}
    assert set(found) == {1, 5}
    assert not any(p.removed for p in found[1].passages) and all(p.removed for p in found[5].passages)
    assert found[5].first_seen_in == [1] and found[5].passages[0].start >= 5 and found[5].passages[-1].end <= 56


def changed(text, *places):
    words = text.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


@pytest.mark.parametrize("block", [512, 3])
def test_repeats_with_changed_words(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    texts, expected = [], {}
    for n in range(20):
        # a variant with too many changes comes first, then equal copies
        passage, first = sentence(10_000 * n, 40), len(texts)
        for copy in (changed(passage, 6, 13, 20, 27, 34), passage, passage, passage):
            own = 10_000 * n + 1000 * (len(texts) - first + 1)
            texts.append(f"{sentence(own, 40)} {copy} {sentence(own + 500, 40)}")
        expected |= {first + 1: [(40, 80, False)], first + 2: [(40, 80, True)], first + 3: [(40, 80, True)]}
    for n in range(20, 40):
        # one word is changed in the middle
        passage, first = sentence(10_000 * n, 60), len(texts)
        texts += [f"{sentence(10_000 * n + 1000, 25)} {passage}", f"{changed(passage, 30)} {sentence(10_000 * n + 2000, 25)}"]
        expected |= {first: [(25, 85, False)], first + 1: [(0, 60, True)]}
    far = 1 << 60
    docs = frame(spark, texts).withColumn("doc_id", F.col("doc_id") + far)
    found = {r.doc_id - far: [tuple(p) for p in r.passages] for r in repeated_passages.find_repeats(docs).collect()}
    assert found == expected


def test_repeat_lengths_and_places():
    rng = np.random.default_rng(5)
    hits = rng.random((4000, 24)) < rng.choice((0.6, 0.9, 0.97), (4000, 1))
    start, end = repeated_passages.extents(hits, (80, 100))
    for least in (3, 8, 12):
        assert (repeated_passages.long_enough(hits, least, (80, 100)) == (end - start >= least)).all()
    # repeats of one n-gram are told apart, equal lines stay equal, and 0 stays
    named = repeated_passages.occurrences(np.array([[0, 7, 7, 9, 0], [7, 9, 7, 0, 0]], np.uint32))
    assert named[0, 1] != named[0, 2] and set(named[0].tolist()) == set(named[1].tolist()) and named[0, 4] == 0
    ids, at = np.sort(rng.integers(3, size=90)), np.zeros(90, np.int64)
    for i in range(3):
        at[ids == i] = np.sort(rng.choice(400, (ids == i).sum(), replace=False))
    keys = rng.permutation(90)
    runs = [np.flatnonzero((ids == ids[i]) & (at >= at[i]) & (at < at[i] + repeated_passages.THIN)) for i in range(90)]
    assert repeated_passages.thinned(ids, at, keys).tolist() == sorted({int(r[keys[r].argmin()]) for r in runs})


def test_toxicity_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/../sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/../sf0.1/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    network = toxicity.fit(docs, labels.where(fold != 0))
    held = toxicity.score(docs.join(labels.where(fold == 0), "doc_id"), network).select("toxic", "toxicity").collect()
    right = Counter((r.toxic, r.toxicity >= 0.5) for r in held)
    assert right[1, True] / (right[1, True] + right[1, False]) > 0.8
    assert right[0, True] / (right[0, True] + right[0, False]) < 0.02
    odd = toxicity.score(frame(spark, [None, "", "x" * 100_000]), network).collect()
    assert all(0 <= r.toxicity <= 1 for r in odd)


def test_toxicity_without_two_labels(spark):
    docs = frame(spark, ["a", None])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert all(r.toxicity < 0.5 for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect())


def test_operators_on_empty_tables(spark):
    empty = frame(spark, [])
    vocabulary = bpe.load_vocabulary(spark)
    assert benchmark_hits.find_items(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert bpe.encode(empty, vocabulary).count() == secrets.find_secrets(empty).count() == 0
    assert license_scan.find_licenses(empty).count() == near_copies.group_near_copies(empty).count() == 0
    assert repeated_passages.find_repeats(empty).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three, four = (sentence(1000 * n, 30) for n in range(4))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, four), (5, four), (6, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (None, three), (5, four), (6, None), (None, "")], key=str)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    kept = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert docs * 0.5 < kept.count() < docs
    assert hashlib.sha256(kept.first()["tokens"]).hexdigest()


def test_texts_that_share_only_a_line_are_not_compared_one_by_one(monkeypatch):
    rng, middle = np.random.default_rng(3), repeated_passages.AROUND
    around = rng.integers(1000, 1 << 31, (600, 2 * middle), np.int32)  # made-up n-grams
    around[:, middle - 12:middle + 13] = np.arange(1, 26)  # the line
    around[400:, middle - 30:middle - 12] = np.arange(100, 118)  # the rest of a longer passage
    around[:400, 0] = around[np.arange(400) ^ 1, 1]  # each of the others has one more n-gram in common with its neighbour
    seen, look = [], repeated_passages.long_enough
    monkeypatch.setattr(repeated_passages, "long_enough", lambda hits, *more: seen.append(len(hits)) or look(hits, *more))
    found, start, end, first = repeated_passages.similar_places(
        np.zeros(600, int), np.arange(600), np.zeros(600, bool), around, (80, 100))
    assert found.tolist() == list(range(400, 600)) and set(first.tolist()) == {400}
    assert (start == middle - 30).all() and (end == middle + 13).all()
    assert sum(seen) < 5_000
    assert not len(repeated_passages.similar_places(np.zeros(1, int), np.zeros(1, int), np.zeros(1, bool), around[:1], (80, 100))[0])


def test_repeated_ids_with_texts_of_different_length_hold_their_passages(spark):
    passage = sentence(0, 90)
    rows = [(1, sentence(1000, 400) + " " + passage), (1, "short text of the same id " + sentence(5000, 40)), (1, ""),
            (2, sentence(3000, 50) + " " + passage), (3, sentence(7000, 100))]
    found = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: [(p.start, p.end, p.removed) for p in r.passages] for r in found.collect()}
    assert got == {1: [(400, 490, False)], 2: [(50, 140, True)]}


def test_toxicity_learns_from_every_labelled_row(spark):
    # made-up texts: only the last thousand by the hash of their id are toxic
    docs = spark.range(7000).withColumnRenamed("id", "doc_id").withColumn(
        "toxic", (F.row_number().over(Window.orderBy(F.xxhash64("doc_id"))) > 6000).cast("int"))
    docs = docs.withColumn("text", F.when(F.col("toxic") == 1, "you vile thing").otherwise("a fine day"))
    network = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    found = toxicity.score(docs, network).groupBy("toxic", (F.col("toxicity") >= 0.5).alias("said")).count().collect()
    assert {tuple(r) for r in found} == {(0, False, 6000), (1, True, 1000)}


def test_toxicity_holds_few_bytes_a_word():
    texts = [sentence(i, 400) for i in range(50)]
    batch = pa.RecordBatch.from_pydict({"_text": texts, "_label": [0] * 50})
    (rows, labels), = toxicity._chunks(iter([batch]), 100)
    assert len(rows) == len(labels) == 50
    assert len(pickle.dumps(rows)) < 8 * 400 * 50


def test_toxicity_moves_only_labelled_texts(spark):
    # made-up texts, one in a hundred with a label
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    known = docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("_id"), F.lit(1).alias("_label"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled = toxicity._labelled(docs, known, "doc_id", "text")
        plan = labelled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert labelled.count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
