"""URL verdicts, archives and exact search against plain restatements."""

import gzip
import hashlib
import io
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from likewise.llm import url_filter, vector_search, warc


def test_url_rules(spark):
    urls = [None, "", "no scheme", "https://Example.COM/en/1?x=1", "http://a.www.example.com/en/", "https://x.net/es/a#b",
            "https://x.net", "ftp://x.net/en/q", "https://notexample.com/en/", "https://com", "x://y://net/es/", "http://é.com/ü?"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = {r.page_id: r for r in url_filter.judge(pages.withColumn("host", F.lit("clash"))).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(len(urls))] == [
        ("", "", None), ("", "", None), ("", "", None), ("example.com", "/en/1", "example.com/en/"),
        ("a.www.example.com", "/en/", "www.example.com/en/"), ("x.net", "/es/a", "net/es/"), ("x.net", "", None),
        ("x.net", "/en/q", None), ("notexample.com", "/en/", "com/"), ("com", "", None), ("y:", "//net/es/", None),
        ("é.com", "/ü", "com/")]
    assert {r.verdict for r in rows.values()} <= {"allow", "block"}
    assert rows[3].verdict == rows[5].verdict == "block" and rows[4].verdict == rows[8].verdict == "allow"


def test_undecided_urls_are_not_blocked_for_their_suffix(spark):
    pages = [(f"https://{host}.example.{suffix}/{lang}/{1000 + 37 * i}", suffix, lang)
             for i, host in enumerate(("www.first", "blog.second", "m.third", "fourth") * 20)
             for suffix in ("com", "net", "org") for lang in ("en", "en", "en", "fr", "es", "de")]
    judged = url_filter.judge(spark.createDataFrame(pages, "url string, suffix string, lang string"), trees=5)
    open_ones = judged.where("suffix in ('net', 'org') and lang = 'en'")
    assert open_ones.where("rule is null").count() == 480
    assert open_ones.where("verdict = 'block'").count() == 0
    assert judged.where("suffix = 'net' and lang in ('fr', 'es') and verdict = 'allow'").count() == 0


def test_trees_learn_from_labelled_urls(spark):
    def url(i, bad):
        return f"https://h{i % 7}.org/{'a/b/c/' if bad else ''}{i * 7919 if bad else 'page'}?{'a=1&b=2&c=3' if bad else ''}"

    rows = [(url(i, i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows[:400], "url string, label int")
    judged = url_filter.judge(spark.createDataFrame(rows[400:], "url string, label int"), labelled=labelled, trees=5)
    assert judged.where((F.col("verdict") == "block") != (F.col("label") == 1)).count() <= 4
    assert url_filter.judge(labelled.limit(0)).count() == 0


def test_archives_round_trip(spark, workdir):
    html = [None, "", "<p>ü</p>", "same", "same", "same", "x" * 3_000_000, "a\r\n\r\nWARC/1.1\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nEvil: 1", h) for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string").repartition(3)
    archives = warc.normalise(warc.write_archives(pages, f"{workdir}/a"), f"{workdir}/b")
    rows = {int(r.record_id): r for r in warc.read_records(archives).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        last = max(j for j, t in enumerate(html) if (t or "") == (text or ""))
        assert rows[i].payload_digest == b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[i].payload_bytes == len(data)
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == last else ("revisit", str(last)))
        assert rows[i].payload == (data if i == last else None)
        with open(rows[i].archive.removeprefix("file:"), "rb") as file:
            file.seek(rows[i].offset)
            assert file.read(2) == b"\x1f\x8b"


def test_a_cut_archive_fails():
    whole = gzip.compress(warc.record("1", None, b"payload", None, "2024-01-01T00:00:00Z") * 2)
    assert len(list(warc.inflated_records(io.BytesIO(whole)))) == 2
    with pytest.raises(ValueError, match="ends within"):
        list(warc.inflated_records(io.BytesIO(gzip.compress(b"WARC/1.1\r\nContent-Length: 90\r\n\r\nshort"))))


def test_top_k_equals_brute_force(spark, sf001, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    vectors = [(r.vec_id, r.embedding) for r in
               spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").limit(600).collect()]
    same = vectors[0][1]
    vectors += [(1000 + i, same) for i in range(30)]
    odd = [(2000, None), (2050, []), (2100, [None] + same[1:]), (2150, [float("nan")] + same[1:]), (2200, [1.0, 2.0]), (None, same)]
    found = vector_search.top_k(spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>"),
                                F.col("vec_id") % 50 == 0).collect()
    whole = {i: [int(256 * x // 1) for x in v] for i, v in vectors}
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert mine == [(n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert {r.query_id for r in found} == {i for i in whole if i % 50 == 0}
