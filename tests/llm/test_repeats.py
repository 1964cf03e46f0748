"""Repeated passages: every result column against a plain count of all strings."""

import hashlib
import random
from collections import Counter

import pytest

from sessionflow.llm import repeats

SCHEMA = "doc_id long, text string, row string"


def plain_report(rows, least):
    """For each row: size, removed bytes, removed runs and digest of the rest."""
    texts = [(t or "").encode() for _, t, *_ in rows]
    starts = Counter(d[k : k + least] for d in texts for k in range(len(d) - least + 1))
    for (doc_id, *_), d in zip(rows, texts):
        gone = [False] * (len(d) + 1)
        for k in range(len(d) - least + 1):
            if starts[d[k : k + least]] > 1:
                gone[k : k + least] = [True] * least
        runs = sum(a and not b for a, b in zip(gone, gone[1:]))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield doc_id, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def say(rng, size):
    """Invented text of ``size`` bytes."""
    return "".join(rng.choices("abcdefghij klmnop", k=size))


@pytest.mark.parametrize("crowded", [1 << 21, 2000])
def test_passages_around_the_least_length(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "_CROWDED", crowded)
    rng = random.Random(5)
    rows = []
    for size in (399, 400, 401, 900):
        passage = say(rng, size)
        # Different letters around each copy, so that exactly the passage repeats.
        rows += [say(rng, rng.randrange(2, 300)) + chr(65 + k) + passage + chr(65 + k) + say(rng, rng.randrange(2, 300)) for k in range(30)]
    rows += [say(rng, 700) * 2, "é" * 700, say(rng, 399), None, None, ""]
    rows = [(i, t, None) for i, t in enumerate(rows)]
    rows += [rows[0], rows[0], (None, say(rng, 500), ""), (3, say(rng, 450), "")]
    expected = list(plain_report(rows, 400))
    report = repeats.repeat_report(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert Counter(map(tuple, report.collect())) == Counter(expected)
    touched = {i for i, _, gone, *_ in expected if gone}
    assert touched == {0, *range(30, 122)}


def test_one_notice_in_many_surroundings_is_spread(spark, monkeypatch):
    """A notice one byte too short to count stands in many different texts, and
    no task indexes more than a few of them."""
    monkeypatch.setattr(repeats, "_CROWDED", 25_000)
    rng = random.Random(6)
    notice = say(rng, 399)
    rows = [(i, say(rng, 150) + chr(65 + i % 26) + notice + chr(97 + i // 26 % 26) + say(rng, 150), None) for i in range(2000)]
    rows += [(5000 + i, "shared before " + notice + " and after", None) for i in range(3)]
    indexed = repeats.repeated_windows

    def few(parts, least):
        assert sum(notice[100:300].encode() in p for p in parts) <= 400
        return indexed(parts, least)

    monkeypatch.setattr(repeats, "repeated_windows", few)
    found = {r.doc_id: r.n_removed for r in repeats.repeat_report(spark.createDataFrame(rows, SCHEMA).repartition(8)).collect()}
    expected = {i: gone for i, _, gone, *_ in plain_report(rows, 400)}
    assert found == expected and found[5001] == len(rows[-1][1])


def test_texts_longer_than_a_scanned_part(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SLAB", 1000)
    rng = random.Random(7)
    passage = say(rng, 1500)
    rows = [(1, say(rng, 2700) + passage + say(rng, 900) + passage, None), (2, passage[200:] + say(rng, 4000), None)]
    report = repeats.repeat_report(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, report.collect())) == sorted(plain_report(rows, 400))
