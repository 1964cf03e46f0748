"""Filter audit, source mix and token alignment against plain versions."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pytest

from sessionflow.llm import alignment, filters, mixing

SCHEMA = "doc_id long, text string, source string, size string, row string, words string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, nulls, repeated rows, long texts and odd characters."""
    rng = random.Random(21)
    words = ["".join(rng.choice("abcdeéßTH") for _ in range(rng.randrange(1, 9))) for _ in range(500)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [say(rng.choice([3, 150, 199, 200, 201, 450])) for _ in range(70)]
    texts += [t + rng.choice([" #", " A", "\n\n", "", "\t&"]) for t in texts[:30]] + [texts[3]] * 25
    texts += ["same words here " * 90, None, None, "", " ", "\n", "a▁b", "it's 12  x \n y\r;\r", "日本語 🙂　x ", "ab" * 3000, "<|endoftext|> <s> <0x0A>", say(40_000)]
    sources = ["web", "", None, "news", "ödland", "zoo"]
    made = [(i, t, rng.choice(sources[:3] if i % 2 else sources), "clash", None, "clash") for i, t in enumerate(texts)]
    return made + [made[5], made[5], (None, texts[3], "web", "", "", ""), (None, None, "web", "", "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_filter_audit(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(filters, "_SHARD", 20_000)
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 120, 2)}
    table = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in labels.items()] + [(0, 0, 0), (4, None, None)], "doc_id long, quality int, toxic int")
    key = lambda i: (i is None, i or 0)
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", key(i)), key(i))
    expected = defaultdict(Counter)
    failed = []
    for i, text, source, *_ in rows:
        text = text or ""
        words = text.encode().split()
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": first[text] < key(i),
        }
        failed.append((source or "", {f for f in fails if fails[f]}, *labels.get(i, (False, False))))
    assert {f for _, fs, *_ in failed for f in fs} == set("ABCDE")
    for order in map("".join, permutations("ABCDE")):
        for part, fs, good, toxic in failed:
            gone = min((order.index(f) for f in fs), default=9)
            for step, f in enumerate(order):
                found = expected[part, order, step + 1]
                found["kept"] += gone > step
                found["removed"] += gone == step
                found["redundant"] += f in fs and gone < step
                found["unique_fails"] += fs == {f}
                found["good_lost"] += gone == step and good
                found["toxic_lost"] += gone == step and toxic
    shapley = Counter()
    for (part, order, step), found in expected.items():
        shapley[part, order[step - 1]] += found["removed"]
    audit = filters.filter_audit(docs, table).collect()
    assert len(audit) == len(expected) == 600 * len({p for p, *_ in failed})
    for r in audit:
        found = expected[r.part, r.filter_order, r.step]
        assert r.asDict() == {"part": r.part, "filter_order": r.filter_order, "step": r.step, "shapley": shapley[r.part, r.filter_order[r.step - 1]], **found}


def test_words_have_one_number_in_all_shards(spark, docs, rows, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(filters, "_SHARD", 5_000)
    monkeypatch.setattr(filters, "_PART", 100)
    some = docs.where("doc_id < 60").select(F.struct("doc_id").alias("doc"), F.encode("text", "utf-8").alias("text"))
    totals = Counter()
    shards = filters.term_matrix(some).collect()
    for s in shards:
        assert len(s.docs) == len(s.row_ends) and s.row_ends[-1] == len(s.columns) == len(s.counts)
        for column, n in zip(s.columns, s.counts):
            totals[column] += n
    words = Counter(w for i, t, *_ in rows if i is not None and i < 60 for w in t.split())
    assert len(shards) > 4 and sorted(totals.values()) == sorted(words.values())


def plain_targets(sizes):
    """Exact targets: the weighted share, with what full sources leave dealt again."""
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    budget, full = Fraction(3, 2) * sum(sizes.values()), set()
    while len(full) < len(sizes):
        rate = (budget - sum(2 * sizes[s] for s in full)) / sum(weights[s] for s in sizes if s not in full)
        more = {s for s in sizes if s not in full and rate * weights[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    return {s: 2 * sizes[s] if s in full else rate * weights[s] for s in sizes}


def test_mix(spark, docs, rows):
    size = lambda t: len((t or "").encode().split())
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += size(text)
    targets = plain_targets(sizes)
    found = mixing.mix_report(docs).join(docs.select("doc_id", "source").distinct(), "doc_id", "left").collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, size(t)) for i, t, *_ in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    whole, mix = mixing.mix_documents(docs)
    whole, mix = {r.row: r for r in whole.collect()}, sorted(mix.collect())
    taken = Counter()
    halfway = Counter()
    assert [r.position for r in mix] == list(range(len(mix)))
    for r in mix:
        taken[whole[r.row].source] += r.words
        if sum(taken.values()) <= sum(targets.values()) / 2:
            halfway[whole[r.row].source] += r.words
    longest = max(size(t) for _, t, *_ in rows)
    for r in whole.values():
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(float(targets[r.source]))
        assert abs(taken[r.source] - r.target) <= 1
        assert abs(halfway[r.source] - r.target / 2) <= longest
    runs = [{(r.doc_id, r.taken, tuple(r.positions)) for r in mixing.mix_report(d).collect()} for d in (docs, docs.repartition(7))]
    assert runs[0] == runs[1]


def test_a_huge_source_leaves_its_share_to_small_ones(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 5), ("d", 0), (None, 300)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert found == pytest.approx({s: float(t) for s, t in plain_targets({"a": 10, "b": 1000, "c": 5, "d": 0, None: 300}).items()})
    assert sum(found.values()) == pytest.approx(1.5 * 1315)


def plain_alignment(texts):
    """Whole texts by the public libraries; groups and links by comparing all tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    symbols = alignment.byte_level_symbols()
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    out = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts = [[bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a], [spell_b(i) for i in ids_b]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            out.append(([], [], [], []))
            continue
        ends = [[sum(map(len, p[: k + 1])) for k in range(len(p))] for p in parts]
        groups, links, i, j = [], [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(cut) + 1, ends[1].index(cut) + 1
            groups.append((ids_a[i:x], ids_b[j:y]))
            for p in range(i, x):
                for q in range(j, y):
                    if max(ends[0][p] - len(parts[0][p]), ends[1][q] - len(parts[1][q])) < min(ends[0][p], ends[1][q]):
                        links.append((ids_a[p], ids_b[q]))
            i, j = x, y
        out.append((ids_a, ids_b, groups, links))
    return out


def test_token_alignment(docs, rows, monkeypatch):
    monkeypatch.setattr(alignment, "_BLOCK", 30_000)
    monkeypatch.setattr(alignment, "_SLAB", 64)
    some = docs.where("doc_id is null or length(text) is null or length(text) < 20000")
    texts = [(i, t or "") for i, t, *_ in rows if i is None or len(t or "") < 20_000]
    aligned = plain_alignment([t for _, t in texts])
    count = Counter(pair for *_, links in aligned for pair in set(links))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    expected = Counter()
    for (i, _), (a, b, groups, links) in zip(texts, aligned):
        spelt = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = hashlib.sha256(spelt.encode()).hexdigest() if a else ""
        best = sum(count[p] == most[p[0]] for p in links)
        expected[i, len(a), len(b), len(groups), len(links), best, sum(count[p] for p in links), digest] += 1
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.token_alignment(some, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert Counter(map(tuple, found.collect())) == expected
    assert sum(n for (_, a, *_), n in expected.items() if not a) >= 5


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    folder = os.environ["TOKENIZER_DIR"]
    assert filters.filter_audit(none, labels).count() == 0
    assert mixing.mix_report(none).count() == 0
    assert alignment.token_alignment(none, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0
