"""Benchmark leaks against brute force on small tables; all texts are made up."""

import random
import re

import pytest

from ledgerlens.llm import decontamination

SCHEMA = "doc_id long, text string, key string, row string, spans int, window string, words string"
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def invented_tables(seed: int = 4) -> tuple:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdéß7", k=rng.randint(2, 5))) for _ in range(60)]
    items = [" ".join(rng.choices(words, k=k)) for k in (30, 25, 12, 10, 4, 1)]
    items += [items[0], items[1][20:] + ", " + items[2], None, "", " .. "]
    docs = [None, "", "..", items[3], items[4].upper(), "x" + items[4], items[0] * 40]
    for _ in range(120):
        text = rng.choices(words[6:], k=rng.randint(1, 60))
        if rng.random() < 0.5:
            part = rng.choice(items[:6]).split()
            first = rng.randrange(len(part))
            text[5:5] = part[first:first + rng.randint(1, 30)]
        docs.append(rng.choice([" ", ", ", "\n- "]).join(text).title() + rng.choice(["", ".", "!\n"]))
    return docs + docs[-20:], list(enumerate(items)) + [(None, items[2])]


def by_brute_force(text, items, width):
    """(indexes of words inside windows, ids of the items found)."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        part = words_of(item)
        n = min(width, len(part))
        known = {tuple(part[i:i + n]) for i in range(len(part) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in known:
                hit |= set(range(i, i + n))
                found |= {str(item_id)} - {"None"}
    return hit, found


@pytest.mark.parametrize("most_bits", [1 << 24, 64])
def test_marked_and_removed(monkeypatch, spark, most_bits):
    monkeypatch.setattr(decontamination, "MOST_BITS", most_bits)        # 64 bits are all set: every place is compared
    docs, items = invented_tables()
    table = spark.createDataFrame([(i, t, "k", "r", i, "w", "v") for i, t in enumerate(docs)], SCHEMA).repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.mark_leaks(table, benchmark).collect()}
    cleaned = {r.doc_id: r for r in decontamination.remove_leaks(table, benchmark).collect()}
    kept = {r.doc_id for r in decontamination.remove_leaks(table, benchmark, whole_documents=True).collect()}
    assert set(found) == set(cleaned) == set(range(len(docs)))
    for i, text in enumerate(docs):
        hit, ids = by_brute_force(text, items, 10)
        r, words = found[i], words_of(text)
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(words), len(hit), sorted(ids), bool(hit))
        assert cleaned[i].text == text if not hit else words_of(cleaned[i].text) == [w for k, w in enumerate(words) if k not in hit]
        assert cleaned[i][2:] == ("k", "r", i, "w", "v") and (i in kept) == (not hit)
    assert 20 < sum(r.contaminated for r in found.values()) < 140


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    rows = spark.createDataFrame([(None, "a b", 1), (1, "a b", 1), (1, "a b", None), (None, None, None)], none.schema)
    assert decontamination.mark_leaks(none, rows).count() == decontamination.remove_leaks(none, rows).count() == 0
    assert sorted((r.n_words, r.n_hit) for r in decontamination.mark_leaks(rows, none).collect()) == [(0, 0)] + [(2, 0)] * 3
    assert sorted((r.n_hit, r["items"]) for r in decontamination.mark_leaks(rows, rows).collect()) == [(0, [])] + [(2, ["1"])] * 3
