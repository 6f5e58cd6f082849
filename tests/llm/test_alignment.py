"""Token alignment against a plain walk over both token lists; the texts are made up for the test."""

from __future__ import annotations

import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from blotter.llm import alignment
from blotter.llm.tokens import tokenizer_bytes, tokenizer_file

TEXTS = [None, "", " ", "plain words, and more words.", "two  spaces\nlines \t", "trail ", "é Ωmega 日本語 \U0001F600\U0001F468‍\U0001F469", "a▁b",
         "<|endoftext|> <s> <0x41>", "x\0y z", "café   it's", "words " * 3000, "plain words, and more words."]


def walked(text, a_tokens, b_tokens, a, b):
    """Groups of ids and all overlapping id pairs, or nothing if the bytes differ."""
    if not text or any(b"".join(t[i] for i in ids) != f" {text}".encode() for t, ids in ((a_tokens, a), (b_tokens, b))):
        return [], []
    groups, links, i, j, a_end, b_end = [([], [])], [], 0, 0, len(a_tokens[a[0]]), len(b_tokens[b[0]])
    while True:
        links.append((a[i], b[j]))
        low = min(a_end, b_end)
        cut = a_end == b_end
        if a_end == low:
            groups[-1][0].append(a[i])
            i += 1
            a_end += len(a_tokens[a[i]]) if i < len(a) else 0
        if b_end == low:
            groups[-1][1].append(b[j])
            j += 1
            b_end += len(b_tokens[b[j]]) if j < len(b) else 0
        if i == len(a):
            return groups, links
        if cut:
            groups.append(([], []))


def test_groups_and_counts_match_a_plain_walk(spark, monkeypatch):
    definition, model = tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model")
    a_tokens, b_tokens = alignment.byte_level_tokens(definition), alignment.piece_tokens(model)
    one, other = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    one.encode_special_tokens = True
    want = [walked(t, a_tokens, b_tokens, one.encode(f" {t}", add_special_tokens=False).ids, other.encode(t or "")) for t in TEXTS]
    counts = Counter(link for _, links in want for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    documents = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    for pairs in (alignment.PAIRS, 20):  # one table of counts, then several
        monkeypatch.setattr(alignment, "PAIRS", pairs)
        aligned = alignment.align_tokens(documents, definition, model)
        got = {r.doc_id: r for r in alignment.token_groups(aligned).collect()}
        described = {r.doc_id: r for r in alignment.describe_groups(aligned).collect()}
        for i, (groups, links) in enumerate(want):
            assert [(g.a, g.b) for g in got[i].groups] == groups, TEXTS[i]
            assert got[i].n_best == sum(counts[link] == best[link[1]] for link in links)
            assert got[i].count_sum == sum(counts[link] for link in links)
            written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
            assert described[i].asDict() == {
                "doc_id": i, "n_a": sum(len(a) for a, _ in groups), "n_b": sum(len(b) for _, b in groups), "n_groups": len(groups),
                "n_links": len(links), "n_best": got[i].n_best, "count_sum": got[i].count_sum,
                "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if groups else ""}
    assert sum(bool(g) for g, _ in want) >= 9
    assert alignment.describe_groups(alignment.align_tokens(documents.limit(0), definition, model)).collect() == []


def test_tokens_take_little_room_and_are_read_in_one_pass(spark):
    """Each further pass through Python has workers of its own, and each batch holds thousands of rows."""
    definition, model = tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model")
    text = " ".join(f"{word} {n * 7919 % 1000}" for n in range(400) for word in ("storage", "pipeline", "customer", "agreement"))
    documents = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    aligned = alignment.align_tokens(documents, definition, model)
    assert all(len(r.tokens) < len(text) for r in aligned.collect())
    for form, read in ((alignment.GROUPS, alignment.token_groups), (alignment.DESCRIPTION, alignment.describe_groups)):
        direct = alignment.align_tokens(documents, definition, model, form)
        assert direct._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
        assert sorted(direct.collect()) == sorted(read(aligned).collect())
