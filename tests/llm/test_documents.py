"""Document operators against brute force on small, odd tables made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import chunks, decontaminate, lines, pseudonyms, quality, similar, simhash

SCHEMA = "doc_id long, text string, row_hash string, gone string, start int"  # names that operators use too


def table(spark, texts):
    """One row per text, with its number as id; ``(id, text)`` sets the id."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(*r, "x", None, 7) for r in rows], SCHEMA)


def texts_of(df):
    assert df.columns == ["doc_id", "text", "row_hash", "gone", "start"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def test_repeated_lines_go_but_first_ones_stay(spark):
    got = texts_of(lines.drop_repeated_lines(table(spark, [
        "a\nb\nc\nd", "x\n a \n\nb\nc\ny", "a\nb", None, "", "\n\n\n", (6, "a\nb\nc"), (6, "a\nb\nc"), (None, "q\nr\ns"), "p"])))
    assert got == sorted([(0, "a\nb\nc\nd"), (1, "x\ny"), (2, "a\nb"), (3, None), (4, ""), (5, "\n\n\n"), (6, ""), (6, ""),
                          (None, "q\nr\ns"), (9, "p")], key=str)


def test_long_passages_of_one_or_two_lines_go_between_other_neighbours(spark):
    rng = random.Random(4)
    long, brief, half, rest = (words(rng, n) for n in (51, 50, 26, 25))
    given = [f"a\n{long}\nb\n{brief}\nc\n{half}\n\n{rest}\nd", f"e\n{long}\nf\n{brief}\ng\n{half}\n{rest}\nh\n{half}\ni", long]
    assert texts_of(lines.drop_repeated_lines(table(spark, given))) == [
        (0, given[0]), (1, f"e\nf\n{brief}\ng\nh\n{half}\ni"), (2, "")]


def test_repeated_passages_go_wherever_they_begin(spark):
    rng = random.Random(3)
    shared, own = words(rng, 80), [words(rng, rng.randint(3, 90)) for _ in range(12)]
    given = [f"{o} {shared} é{o[::-1]}" for o in own[:6]] + own[6:] + [None, "", "é" * 500]
    got = dict(texts_of(chunks.drop_repeated_passages(table(spark, given))))
    for i, text in enumerate(given):
        if 0 < i < 6:
            assert len(text) - len(shared) <= len(got[i]) < len(text) - 0.5 * len(shared)
        else:
            assert got[i] == text


def test_a_copy_of_a_text_without_cut_points_goes(spark):
    assert texts_of(chunks.drop_repeated_passages(table(spark, ["tick tock " * 50, "tick tock " * 50, "tick", "tick"]))) == [
        (0, "tick tock " * 50), (1, ""), (2, "tick"), (3, "tick")]


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers and addresses.
    text = "card 4111 1111 1111 1111, 4111111111111111, not 4111111111111112; 2001-02-03 or 03.02.2001, not 2001-02-30; " \
           "+1 (017) 555-7713 10.0.0.1 999.0.0.1 ann@mail.example.com"
    got = dict(texts_of(pseudonyms.pseudonymise(table(spark, [text, text + " again", None, "", "plain 12"]), "key")))
    assert got[1] == got[0] + " again" and (got[2], got[3], got[4]) == (None, "", "plain 12")
    new = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), (\d{16}), not 4111111111111112; (\d{4})-(\d\d)-(\d\d) or "
                       r"(\d\d)\.(\d\d)\.(\d{4}), not 2001-02-30; \+1 \(\d{3}\) \d{3}-\d{4} (\d+\.){3}\d+ 999\.0\.0\.1 "
                       r"user-[0-9a-f]{12}@mail\.example\.com", got[0])
    assert new[1].replace(" ", "") == new[2] != "4111111111111111" and new.group(3, 4, 5) == new.group(8, 7, 6)
    digits = [int(d) for d in new[2][::-1]]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def test_secrets_are_linked_in_either_case(spark):
    secret = "9233a8ec" * 5  # invented
    (_, low), (_, high) = texts_of(pseudonyms.pseudonymise(table(spark, [f"token {secret}", f"TOKEN {secret.upper()}"]), "key"))
    assert re.fullmatch("token [0-9a-f]{40}", low) and secret not in low and high == low.upper()


@pytest.mark.parametrize("phone", ["+1 (826) 555-4081", "+44 20 7946 0958", "+46 31-123 45 67"])
def test_a_phone_number_ends_before_the_next_value(spark, phone):
    # Invented numbers and addresses.
    others = ["190.137.223.204", "2001-02-03", "03/02/2001", "03.02.2001", "4111 1111 1111 1111", "4111111111111111",
              "12ab@mail.example.com", "92a8ec33" * 5, "+1 (017) 555-7713", "12:30", *["2024"] * phone.startswith("+1")]
    got = dict(texts_of(pseudonyms.pseudonymise(table(spark, [phone, *others, *(f"{phone} {o}" for o in others)]), "key")))
    n = len(others)
    assert got[0] != phone and all(got[i + 1] != o for i, o in enumerate(others[:9]))
    assert [got[n + 1 + i] for i in range(n)] == [f"{got[0]} {got[i + 1]}" for i in range(n)]


@pytest.mark.parametrize("forms", [("+1 (826) 555-4081", "+18265554081", "+1 826.555.4081"), ("+44 20 7946 0958", "+442079460958"),
                                   ("+353 21 555 0142", "+353215550142")])
def test_a_phone_number_keeps_its_pseudonym_however_it_is_spaced(spark, forms):
    # Invented numbers.
    got = [t for _, t in texts_of(pseudonyms.pseudonymise(table(spark, forms), "key"))]
    assert len({re.sub(r"\D", "", t) for t in got}) == 1 and got[0] != forms[0]
    assert [re.sub(r"\d", "0", t) for t in got] == [re.sub(r"\d", "0", t) for t in forms]


def test_near_duplicates_link_as_all_pairs_do(spark, monkeypatch):
    rng = random.Random(5)
    base = words(rng, 900)
    given = [base, base.upper(), base + " tail", *(base.replace(w, "zz") for w in base.split()[:25]), None, "", " \n", "one",
             "one two", *(words(rng, 5) for _ in range(20))]
    documents = table(spark, [*given, (0, base), (None, "one")])
    prints = [simhash.fingerprint(t, 3) for t in [*given, base, "one"]]
    ids = [*range(len(given)), 0, None]
    groups = list(range(len(ids)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                groups = [groups[j] if g == groups[i] else g for g in groups]
    least = {g: min(i for i, h in zip(ids, groups) if h == g and i is not None) for g in set(groups)}
    want = sorted(((i, f"{p & (2**64 - 1):016x}", least[g]) for i, p, g in zip(ids, prints, groups)), key=str)
    for crowd in (64, 0):  # candidate pairs, then neighbouring points
        monkeypatch.setattr(simhash, "CROWD", crowd)
        assert sorted(map(tuple, simhash.near_duplicates(documents).collect()), key=str) == want
    kept = [i for i, _ in texts_of(simhash.drop_near_duplicates(documents))]
    assert sorted(kept) == sorted(least.values())


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_limits_add_up_to_the_pigeonhole(limit):
    together = np.full((64, 64), 25.0) + np.eye(64) * 25
    plan = simhash.plan_parts(together, 100, limit)
    parts = [b for bits, _ in plan for b in bits]
    assert len(parts) == len(set(parts)) and sum(t + 1 for _, t in plan) == limit + 1


def test_benchmark_words_match_a_plain_search(spark):
    rng = random.Random(7)
    items = [(str(i), words(rng, rng.choice([1, 3, 12, 13, 14, 40]), "abc")) for i in range(12)]
    items += [("10", items[9][1]), (None, "null id words here"), ("e", ""), ("n", None)]
    given = [None, "", "...", *(f"{words(rng, 9, 'ab')} {t.upper() if t else ''}, {words(rng, rng.choice([2, 400]), 'ab')}" for _, t in items)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    documents = table(spark, [*given, (3, given[3])])
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want = {}
    for i, text in enumerate(given):
        doc, hit, found = split(text), set(), set()
        for item, t in items:
            w = split(t)
            n = min(13, len(w))
            for s in range(len(w) - n + 1) if n else ():
                for at in range(len(doc) - n + 1):
                    if doc[at:at + n] == w[s:s + n]:
                        hit |= set(range(at, at + n))
                        found |= {item} - {None}
        want[i] = (len(doc), len(hit), sorted(found))
    rows = decontaminate.benchmark_overlap(documents, bench).collect()
    assert len(rows) == len(given) + 1
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in rows} == want
    clean = {i for i, (n, hit, _) in want.items() if not (hit and 20 * hit >= n)}
    assert {i for i, _ in texts_of(decontaminate.drop_contaminated(documents, bench))} == clean


def test_grades_hold_on_unseen_documents(spark):
    rng = random.Random(11)
    marks = {0: ["vile", "awful"], 1: ["meh", "bland"], 2: []}
    grades = [i % 3 for i in range(450)]
    common = words(rng, 80).split()
    given = [" ".join(rng.sample(rng.choices(common, k=40) + marks[g] * 3, 40 + 3 * len(marks[g]))) for g in grades]
    documents = table(spark, [*given, None, ""])
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:300])] + [(None, 1), (5, None)], "doc_id long, grade int")
    model = quality.train_grades(documents, ratings)
    got = {r.doc_id: r for r in quality.grade_documents(documents, model, 2).collect()}
    right = sum((got[i].tail_probability >= 0.5) == (grades[i] == 2) for i in range(300, 450))
    assert right >= 142 and len(got) == 452
    kept = {i for i, _ in texts_of(quality.select_documents(documents, model, 2))}
    assert kept == {i for i, r in got.items() if r.tail_probability >= 0.5}
    nothing = quality.train_grades(documents, ratings.limit(0))
    assert quality.select_documents(documents, nothing, 2).count() == 452


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    model = quality.fit_grades(np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, int))
    for result in (lines.drop_repeated_lines(none), chunks.drop_repeated_passages(none), pseudonyms.pseudonymise(none, "k"),
                   simhash.near_duplicates(none), simhash.drop_near_duplicates(none), decontaminate.drop_contaminated(none, bench),
                   quality.select_documents(none, model, 2)):
        assert result.collect() == []
    assert quality.text_features(pa.array([], pa.string()))[0].size == 0


@pytest.mark.parametrize("size, percent, block", [(5, 80, similar.BLOCK), (3, 90, 900), (2, 70, 300)])
def test_similar_documents_link_as_all_pairs_do(spark, size, percent, block):
    """Small blocks split every group, so links are also found across blocks."""
    rng = random.Random(5)
    base, given = words(rng, 120).split(), [None, "", " ", "one", "One  two", "a b c", "a b c d"]
    for _ in range(120):
        text = list(base)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(text))
            text[at:at + 1] = rng.choice([[], [f"x{rng.randrange(30)}"], [text[at], "y"]])
        given.append(" ".join(text))
    for _ in range(60):
        text = rng.choices("abcd", k=rng.randint(1, 14))
        given += [" ".join(text), " ".join([*text, "a"]), " ".join(text[:-1])]
    given += given[20:30]
    sets = []
    for text in given:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    groups = list(range(len(given)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and groups[i] != groups[j]:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    found = similar.similar_documents(table(spark, [*given, (None, "one two")]), size, percent, block)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, groups))] + [(None, len(sets[4]), 4)], key=str)
