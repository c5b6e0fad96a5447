"""Token alignment and packing against plain restatements with the tokenizers' own libraries."""

import os
import random
from collections import Counter
from struct import unpack

import pytest
import sentencepiece
from tokenizers import Tokenizer

from likewise.llm import packing, token_alignment
from likewise.llm.bpe import token_bytes

TEXTS = ["Hello  wörld, it's\n\nfine ", "日本語 🤷🏽 x", "a", "a", " lead and  trail  ", "<|endoftext|> <s> </s> <0x0A>", "tab\tand\r\nline",
         "▁ is read as a space", "", None, "é \x00\x1c \x85 　z", "word " * 3000 + "x" * 5000, "ſẞ ½ ١٢ naïve"]


def library_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def ends(ids, held):
    at, out = 0, []
    for i in ids:
        at += len(held[i])
        out.append(at)
    return out


def plain_alignment(texts):
    """Groups and links of every text, found by encoding it whole and comparing all byte ranges of a group."""
    first, second = library_files()
    a_coder, b_coder = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a_coder.encode_special_tokens = True
    with open(first, encoding="utf-8") as file:
        a_held = token_bytes(file.read())
    pieces = [b_coder.id_to_piece(i) for i in range(b_coder.get_piece_size())]
    b_held = [bytes([int(p[3:-1], 16)]) if b_coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    for text in texts:
        raw = f" {text or ''}".encode()
        a = a_coder.encode(raw.decode(), add_special_tokens=False).ids if text else []
        b = b_coder.encode(text) if text else []
        if text and (b"".join(a_held[i] for i in a) != raw or b"".join(b_held[i] for i in b) != raw):
            a = b = []
        a_ends, b_ends, groups, links, i, j = ends(a, a_held), ends(b, b_held), [], [], 0, 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            i_end, j_end = a_ends.index(cut, i) + 1, b_ends.index(cut, j) + 1
            groups.append(",".join(map(str, a[i:i_end])) + "|" + ",".join(map(str, b[j:j_end])))
            links += [(a[p], b[q]) for p in range(i, i_end) for q in range(j, j_end)
                      if max(a_ends[p - 1] if p else 0, b_ends[q - 1] if q else 0) < min(a_ends[p], b_ends[q])]
            i, j = i_end, j_end
        yield len(a), len(b), ";".join(groups), links


def test_alignment_equals_comparing_byte_ranges_of_whole_texts(spark):
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, groups string")
    aligned = token_alignment.align(table.repartition(3), token_alignment.load_models(spark, *library_files()))
    found = {row.doc_id: row for row in token_alignment.count_links(aligned).collect()}
    expected = list(plain_alignment(TEXTS))
    count = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = found[i]
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (n_a, n_b, groups, len(groups.split(";")) if groups else 0)
        assert (row.n_links, row.count_sum) == (len(links), sum(count[link] for link in links))
        assert row.n_best == sum(count[link] == best[link[1]] for link in links)
    assert expected[7][0] == 0  # its sign comes back as a space
    assert token_alignment.count_links(token_alignment.align(table.limit(0), token_alignment.load_models(spark))).count() == 0


def test_faster_coder_reads_special_names_as_text():
    first, _ = library_files()
    library = Tokenizer.from_file(first)
    with open(first, encoding="utf-8") as file:
        coder = packing.Encoder(file.read())
    for special in (True, False):
        library.encode_special_tokens = not special
        for text in filter(None, TEXTS):
            assert coder.encode(text, special).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_in_gapless_sequences(spark):
    texts = [*TEXTS, " " * 300_000]
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] * 2, "doc_id int, text string, length int")
    pieces = packing.cut_documents(table.repartition(3), packing.load_vocabulary(spark), size=64)
    rows = packing.pack(pieces, packing.Capacity(64)).collect()
    library = Tokenizer.from_file(library_files()[0])
    total = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        total += 2 * len(ids)
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        for copy in own[::2], own[1::2]:
            assert [x for r in copy for x in unpack(f"<{r.length}I", r.ids)] == ids
            assert all(r.length == 64 for r in copy[1:]) and [r.start for r in copy] == [
                sum(r.length for r in copy[:k]) for k in range(len(copy))]
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64 and len(filled) <= total / 64 * 1.02 + 1
    assert packing.pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("by", ["product", "norm"])
def test_plans_keep_every_capacity_and_place_every_piece(by):
    draw = random.Random(3)
    for _ in range(300):
        size = draw.choice([7, 20, 64])
        capacity = packing.Capacity(size, draw.choice([None, 1, 5]), draw.choice([None, size * size // 2]), by=by)
        longest = int(min(size, capacity.limits()[2] ** 0.5))
        counts = {draw.randint(1, longest): draw.randint(0, 30) for _ in range(draw.randint(0, 12))}
        plan, held = packing.plan_packing(counts, capacity), {}
        for length, places in plan.places.items():
            firsts = sorted(places) + [(counts[length],)]
            for (first, sequence, _, copies), (until, *_) in zip(firsts, firsts[1:]):
                for number in range(until - first):
                    held.setdefault(sequence + number // copies, []).append(length)
        assert Counter(n for own in held.values() for n in own) == Counter({n: c for n, c in counts.items() if c})
        assert len(held) == plan.sequences
        for own in held.values():
            assert ([sum(own), len(own), sum(n * n for n in own)] <= capacity.limits()).all()
    with pytest.raises(ValueError):
        packing.plan_packing({9: 1}, packing.Capacity(8))


def test_a_plan_stays_small_when_the_table_grows():
    plans = [packing.plan_packing({n: scale * (1 + 4000 // n) for n in range(1, 2049)}) for scale in (1, 10 ** 6)]
    sizes = [sum(map(len, plan.places.values())) for plan in plans]
    assert sizes[1] < 4 * 2048 > sizes[0]
