"""Packing, record files, URL rules and Hamming search on small tables made up for the test."""

from __future__ import annotations

import bisect
import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import hamming, packing, records, urls
from blotter.llm.tokens import Encoder, tokenizer_file

ODD = [None, "", "a  b", "x \n y", " lead", "trail ", "\t a", "A<|endoftext|>b c", "it's we'll 123 4", "a\0 b c", "é Σας ΟΔΟΣ x", "w " * 9000,
       "End. x!? No,y;z 5.5 a.b \"Q,\" é,e İ. ñ:", "it.\nIt, it\x1c it\u0301. e\u0301 \u0301a"]


def ids_of(name, texts, end):
    tokenizer = Encoder(tokenizer_file(name)).tokenizer
    return [[*e.ids, end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    for texts in (ODD, [t for t in ODD if "\0" not in (t or "")]):
        ids, offsets = Encoder(tokenizer_file(name)).encode(pa.array(texts), 7)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == ids_of(name, texts, 7)


def test_plan_is_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 2, 10, 37, 64])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 50))]
        rooms, made = [], 0
        for n in sorted(lengths, reverse=True):
            at = bisect.bisect_left(rooms, n)
            made += at == len(rooms)
            bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - n)
        plan = packing.pack_lengths({n: lengths.count(n) for n in set(lengths)}, capacity)
        last = {}
        for n in set(lengths):
            runs = plan[plan[:, 0] == n]
            for rank in range(lengths.count(n)):
                run = runs[np.searchsorted(runs[:, 1], rank, "right") - 1]
                last.setdefault(run[2] + rank - run[1], []).append((run[3], n))
        assert len(last) == made
        for pieces in last.values():
            ends = np.cumsum([n for _, n in sorted(pieces)])
            assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packed_pieces_rebuild_every_document(spark):
    documents = spark.createDataFrame([*enumerate(ODD), (1, "")], "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"), 1, capacity=64).collect()
    want = ids_of("word_bpe_49k.json", ODD, 1)
    for i in set(range(len(ODD))) - {1}:
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in pieces for x in r.ids] == want[i]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and r.start == 64 * r.piece for r in pieces)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert o + n <= 64 and o2 == (o + n if s == s2 else 0)


def test_records_read_back_in_any_order(spark, tmp_path):
    documents = spark.createDataFrame([*enumerate(ODD), (None, "no id")], "doc_id long, text string")
    records.write_records(documents, f"{tmp_path}/records", tokenizer_file("byte_bpe_50k.json"), 2)
    rows = records.write_index(spark, f"{tmp_path}/records", f"{tmp_path}/index").collect()
    want, start = [(None, "no id"), *enumerate(ODD)], 0
    for r in sorted(rows, key=lambda r: -1 if r.doc_id is None else r.doc_id):
        doc_id, text = want.pop(0)
        ids = ids_of("byte_bpe_50k.json", [text], 2)[0]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        with open(r.file.removeprefix("file:"), "rb") as file:
            file.seek(r.position)
            found = records.read_frame(file)
        assert found[0] == doc_id and found[1].tolist() == ids
        start += len(ids)
    damaged = bytearray(records.frame(1, np.arange(9), 2))
    damaged[20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.read_frame(io.BytesIO(damaged))


def test_rules_and_model_judge_urls(spark):
    labelled = [(f"http://{host}.example.com/{i}", int(host == "spam-farm")) for host in ("spam-farm", "gardens") for i in range(5)]
    model = urls.train_url_model(spark.createDataFrame([*labelled, ("x", None)], "url string, blocked int"))
    cases = {
        "HTTP://WWW.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, None),
        "x://y.com/fr/://z#f": ("y.com", "/fr/://z", None, None),
        "http://m.spam-farm.example.net/a": ("m.spam-farm.example.net", "/a", None, "block"),
        "http://gardens.example.net?q": ("gardens.example.net", "", None, "allow"),
        None: ("", "", None, None), "no scheme": ("", "", None, None), "": ("", "", None, None),
    }
    pages = spark.createDataFrame([*enumerate(cases)], "page_id long, url string")
    got = urls.judge_urls(pages, [("allow", "org/"), ("block", "example.org/es/")], model).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(got, cases.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ([verdict] if verdict else ["allow", "block"])


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=64)]) for i in range(60)]
    vectors += [(100 + i, vectors[0][1]) for i in range(15)] + [(200, None), (None, vectors[1][1]), (3, vectors[3][1])]
    codes = hamming.sign_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    known = [(r.vec_id, r.code) for r in codes.collect()]
    assert len(known) == 75
    got = hamming.nearest_codes(codes, codes.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    want = [(q, i, d, rank) for q, code in sorted(known) if q % 20 == 0 for rank, (d, i) in enumerate(
        sorted((((code ^ c) & (2**64 - 1)).bit_count(), i) for i, c in known if i != q)[:5], 1)]
    assert [(r.query_id, r.neighbour_id, r.distance, r.rank) for r in got] == want
    split = hamming.nearest_codes(codes, codes.where("vec_id % 20 = 0"), k=5, block=7)  # segment values in many blocks
    assert split.orderBy("query_id", "rank").collect() == got
    assert hamming.nearest_codes(codes.limit(0), codes.limit(0)).collect() == []


def test_equal_codes_find_each_other_but_not_themselves(spark):
    codes = spark.range(2000).selectExpr("id vec_id", "if(id < 1900, 5L, id) code")
    got = {}
    for r in hamming.nearest_codes(codes, codes.where("vec_id < 1900"), k=3, block=50).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.neighbour_id, r.distance)
    assert got == {q: dict(enumerate([(i, 0) for i in range(4) if i != q][:3], 1)) for q in range(1900)}
