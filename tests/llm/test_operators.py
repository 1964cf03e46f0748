"""Each operator against a plain version of it, on small rows with odd ones."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from sessionflow.llm import bpe, common, lines, neighbours, packing, repeats, sharding, simhash, vectors

SCHEMA = "doc_id long, text string, size string, row string"


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, nulls and odd characters."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [say(90) for _ in range(3)]
    out = [say(rng.randrange(1, 250)).replace(" a", "\n") for _ in range(60)]
    out += [say(30) + "\n" + s + "\n" + say(20) for s in shared for _ in range(4)]
    out += [out[0]] * 30 + [out[5] + " x", out[5] + " y", out[5].replace(" ", "  ")]
    out += [None, None, "", " ", "\n\n\n\n", "one", "Two words", "é" * 900, "ab" * 2000, "日本語 🙂\x1c x", "\n".join(["again and again"] * 40)]
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "clash", None) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_shards(docs, rows):
    found = {r.doc_id: r for r in sharding.shard_documents(docs, 7).collect()}
    assert len(found) == len(rows)
    loads, slots, home = Counter(), defaultdict(list), defaultdict(set)
    for i, text, *_ in rows:
        data = (text or "").encode()
        assert (found[i].size, found[i].text_crc32) == (len(data) + 16, zlib.crc32(data))
        loads[found[i].shard] += found[i].size
        slots[found[i].shard].append(found[i].slot)
        home[data].add(found[i].shard)
    assert all(len(s) == 1 for s in home.values()) and set(loads) <= set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = Counter()
    for _, text, *_ in rows:
        groups[text or ""] += len((text or "").encode()) + 16
    assert max(loads.values()) <= max(max(groups.values()), sum(loads.values()) / 7 + sorted(groups.values())[-2])


def test_smallest_capacity_equals_brute_force(spark):
    rng = random.Random(2)
    sizes = [(k << 40, rng.randrange(1, 60), 1) for k in rng.sample(range(1 << 22), 500)]
    groups = spark.createDataFrame(sizes, "key long, size long, n long").cache()
    ordered = [s for _, s, _ in sorted(sizes)]

    def fits(capacity, shards):
        used, load = 1, 0
        for s in ordered:
            if load + s > capacity:
                used, load = used + 1, 0
            load += s
        return used <= shards and max(ordered) <= capacity

    for shards in (2, 9, 40):
        ranges = sharding._Ranges(groups)
        found = sharding._smallest_capacity(ranges, shards)
        assert found == next(c for c in range(1, sum(ordered) + 1) if fits(c, shards))


def test_fingerprints_and_groups(docs, rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == len(rows) and found[0].component_id == 0
    ids = sorted(found)
    label = {i: i for i in ids}
    for _ in ids:
        changed = False
        for a in ids:
            for b in ids:
                if bin((found[a].fp ^ found[b].fp) & (2**64 - 1)).count("1") <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
        if not changed:
            break
    assert {i: found[i].component_id for i in ids} == label
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


def test_one_row_of_each_group_is_kept(spark):
    rng = random.Random(6)
    # Invented texts without common words.
    a, b, c, d = (" ".join(f"{name}{rng.randrange(10**6)}" for _ in range(80)) for name in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, c), (None, c), (2, d), (2, d.upper()), (2, "other words"), (3, d)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    found = [(r.doc_id, r.text.lower()) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, a), (None, b), (None, c), (2, d), (2, "other words")], key=str)


def test_close_fingerprints_are_all_found(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-(2**63), 2**63 - 1, 60)
    prints = {int(b) for b in base}
    for b in base:
        for _ in range(12):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            prints.add(int(np.int64(b) ^ np.bitwise_xor.reduce(np.left_shift(np.int64(1), flips))))
    prints = sorted(prints)
    expected = {(a, b) for a in prints for b in prints if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 2}
    df = spark.createDataFrame([(p, p) for p in prints], "fp long, owner long")
    assert {tuple(sorted(r)) for r in simhash.near_fingerprints(df).collect()} == expected


def plain_line_dedup(rows):
    seen, out = set(), {}
    for i, text in rows:
        all_lines = (text or "").split("\n")
        full = [k for k, x in enumerate(all_lines) if x.strip(" ")]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            key = tuple(all_lines[k].strip(" ") for k in (a, b, c))
            if key in seen:
                gone.update(range(a, c + 1))
            seen.add(key)
        out[i] = "\n".join(x for k, x in enumerate(all_lines) if k not in gone) if gone else text
    return out


def test_lines(spark, docs, rows):
    extra = [(1000 + k, "\n".join(f"line {(k * j) % 7}" for j in range(12)), "", "") for k in range(9)]
    df = docs.unionByName(spark.createDataFrame(extra, SCHEMA))
    expected = plain_line_dedup([(r[0], r[1]) for r in [*rows, *extra]])
    kept = lines.remove_repeated_lines(df)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == expected
    assert sum(r.n_removed for r in lines.line_report(df).collect()) > 100


@pytest.mark.parametrize("least,gram", [(40, 12), (400, 200)])
def test_repeated_strings(docs, rows, least, gram):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    starts = Counter(d[k : k + least] for d in data.values() for k in range(len(d) - least + 1))
    found = {r.doc_id: r.spans for r in repeats.repeated_spans(docs, least, gram).collect()}
    for i, d in data.items():
        covered = set()
        for k in range(len(d) - least + 1):
            if starts[d[k : k + least]] > 1:
                covered.update(range(k, k + least))
        assert {k for s in found.get(i, []) for k in range(*s)} == covered, i


def test_repeat_report_and_removal(docs, rows):
    report = {r.doc_id: r for r in repeats.repeat_report(docs).collect()}
    assert len(report) == len(rows)
    for i, text, *_ in rows:
        if not report[i].n_removed:
            assert report[i].kept_sha256 == hashlib.sha256((text or "").encode()).hexdigest() and not report[i].n_spans
    assert report[0].n_removed == report[0].n_bytes or report[0].n_bytes < 400
    left = repeats.remove_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(rows)


def best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - n)
    return len(gaps)


def test_packing(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    found = packing.pack_documents(docs, path, capacity=256, with_ids=True).collect()
    ids = defaultdict(bytes)
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(ids[r.doc_id]) and r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        ids[r.doc_id] += r.ids
    for i, text, *_ in rows:
        assert np.frombuffer(ids[i], "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    held = defaultdict(list)
    for r in found:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [0, *ends[:-1]] == [a for a, _ in sorted(parts)] and ends[-1] <= 256
    assert len(held) <= best_fit([r.length for r in found], 256) + 2


def test_pipeline_returns_whole_sequences(docs, rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole.encode_special_tokens = True
    sequences = defaultdict(bytes)
    for r in sorted(corpus_pipeline.pack(docs.sparkSession, docs, "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences[r.sequence_id]) == 4 * r.offset
        sequences[r.sequence_id] += r.ids
    packed = Counter(i for s in sequences.values() for i in np.frombuffer(s, "<u4").tolist())
    expected = Counter(i for _, text, *_ in rows for i in [*whole.encode(text or "", add_special_tokens=False).ids, 1])
    assert packed == expected


def test_byte_pairs_like_the_public_library(docs, rows):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = bpe.read_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {i: library.encode_ordinary(t or "") for i, t, *_ in rows}
    encoded = bpe.encode_documents(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()} == {i: t or "" for i, t, *_ in rows}
    for r in bpe.encoding_digests(docs, path).collect():
        assert r.n_tokens == len(expected[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, expected[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((rows[r.doc_id][1] or "").encode()).hexdigest()


def test_byte_pairs_of_odd_white_space():
    import pyarrow as pa
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Invented fragments, joined at random.
    parts = [" ", "  ", "\n", "\u3000", "\x85", "\xa0", "\x1c", "a", "aa", "'s", "12", "é", "日本", "🙂", " th", "ing", "?!"]
    rng = random.Random(3)
    odd = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)] + ["", " ", "a" * 50_000, " " * 5000]
    encoder = bpe.ByteEncoder(ranks)
    ids = encoder.encode(pa.array(odd))
    assert ids.to_pylist() == [library.encode_ordinary(t) for t in odd]
    assert encoder.decode(ids).to_pylist() == [t.encode() for t in odd]


@pytest.fixture(scope="module")
def embedded():
    """Invented vectors: groups of close ones, many equal ones, and odd ones."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    rows = np.concatenate([rng.normal(size=(300, 16)), centres.repeat(6, 0) + rng.normal(0, 0.12, (240, 16)), centres[:1].repeat(80, 0)])
    listed = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(rows)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1.0, 2.0], []]
    return listed + [(1000 + i, v, None) for i, v in enumerate(odd)]


def test_vector_links(spark, embedded):
    df = spark.createDataFrame(embedded, "vec_id long, embedding array<double>, n long")
    found = {r.vec_id: r for r in vectors.near_duplicates(df).collect()}
    rows = np.array([v for i, v, _ in embedded if i < 1000])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    got = np.array([found[i].n_links for i in range(len(rows))])
    expected = near.sum(1) - 1
    assert (got <= expected).all() and got.sum() >= 0.98 * expected.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(1000, 1007))
    assert {found[i].component_id for i in range(540, 620)} == {found[540].component_id}


def test_nearest_vectors(spark, embedded):
    df = spark.createDataFrame(embedded, "vec_id long, embedding array<double>, n long")
    found = defaultdict(list)
    from pyspark.sql import functions as F

    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    rows = np.array([v for i, v, _ in embedded if i < 1000])
    assert sorted(found) == list(range(0, len(rows), 20))
    hits = 0
    for q, got in found.items():
        scores = (rows * rows[q]).sum(1)
        scores[q] = -np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(len(rows)), -scores))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


@pytest.mark.parametrize("share,least", [(neighbours.SHARE, 1.0), (0.15, 0.9)])
def test_nearest_vectors_of_mixed_lengths(spark, monkeypatch, share, least):
    from pyspark.sql import functions as F

    monkeypatch.setattr(neighbours, "_BLOCK", 64)
    rng = np.random.default_rng(5)
    # Invented vectors around 50 directions; one is far longer than all others.
    rows = rng.normal(size=(50, 16)).repeat(40, 0) + rng.normal(0, 0.2, (2000, 16))
    rows *= rng.lognormal(0, 1, (2000, 1))
    rows[7] *= 1e5
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, share=share).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 2000, 20):
        scores = rows @ rows[q]
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= least * 20 * 100


def test_queries_of_a_block_are_compared_in_parts(spark, embedded, monkeypatch):
    from pyspark.sql import functions as F

    whole = neighbours.best_of

    def bounded(queries, *others):
        assert len(queries) <= 60
        return whole(queries, *others)

    df = spark.createDataFrame(embedded, "vec_id long, embedding array<double>, n long").where("vec_id < 1000")
    expected = neighbours.nearest(df, F.col("vec_id") % 2 == 0).collect()
    monkeypatch.setattr(neighbours, "_QUERIES", 30, raising=False)
    monkeypatch.setattr(neighbours, "best_of", bounded)
    assert sorted(neighbours.nearest(df, F.col("vec_id") % 2 == 0).collect()) == sorted(expected)


@pytest.mark.parametrize("share", [neighbours.SHARE, 0.2])
def test_vectors_of_two_lengths(spark, share):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(9)
    # Invented vectors: 30 of 8 components and 10 of 5, each of them twice.
    rows = [v.tolist() for n, count in ((8, 30), (5, 10)) for v in rng.normal(size=(count, n)).repeat(2, 0)]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").coalesce(1)
    linked = {r.vec_id: r for r in vectors.near_duplicates(df, threshold=0.999).collect()}
    assert all((linked[i].n_links, linked[i].component_id) == (1, i - i % 2) for i in range(80))
    found = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 5 == 0, k=100, share=share).collect():
        found[r.query_id].append(r.vec_id)
    assert {q: sorted(ids) for q, ids in found.items()} == {q: [i for i in (range(60) if q < 60 else range(60, 80)) if i != q] for q in range(0, 80, 5)}


def test_a_very_long_text_leaves_the_sample_whole(spark):
    # Invented texts; the first one sampled is longer than all may be together.
    ids = [i for i in range(40) if zlib.crc32(str(i).encode()) % 4 != 2]
    labels = spark.createDataFrame([(i, k % 2) for k, i in enumerate(ids)], "doc_id long, toxic int")
    first = labels.selectExpr("min_by(doc_id, xxhash64(doc_id))").first()[0]
    docs = spark.createDataFrame([(i, "x" * 5000 if i == first else f"text {i}") for i in ids], "doc_id long, text string")
    sample = common.labelled_sample(docs, labels, "toxic", 100, 4000)
    assert sorted(sample["text"]) == sorted(f"text {i}" for i in ids if i != first)
    with pytest.raises(ValueError, match="toxic = 1"):
        common.labelled_sample(docs, labels.where("toxic = 0"), "toxic", 100, 4000)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    assert sharding.shard_documents(none, 4).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert repeats.repeat_report(none).count() == 0
    assert packing.pack_documents(none, os.path.join(folder, "word_bpe_49k.json")).count() == 0
    assert bpe.encoding_digests(none, os.path.join(folder, "byte_bpe_multi_50k.tiktoken")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicates(empty).count() == 0
    from pyspark.sql import functions as F

    assert neighbours.nearest(empty, F.col("vec_id") % 20 == 0).count() == 0
