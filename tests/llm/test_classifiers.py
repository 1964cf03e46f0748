"""Toxicity and quality: plain versions of the scores, and held-out labels."""

import math
import random
import zlib

import numpy as np
import pytest

from sessionflow.llm import quality, queries, toxicity

SCHEMA = "doc_id long, text string, score string"


def plain_toxicity(text, lexicon):
    """Every entry at every word, without an automaton."""
    words = toxicity.fold(text).split()
    joined = f" {' '.join(words)} "
    phrases = [f" {' '.join(toxicity.fold(e).split())} " for e in lexicon.exceptions]
    harmless = [(i, i + len(p)) for p in phrases for i in range(len(joined)) if joined.startswith(p, i)]
    total = 0.0
    for entry, weight in lexicon.weights.items():
        for i in range(len(joined)):
            if joined.startswith(" " + entry, i) and not any(a <= i and i + len(entry) + 1 <= b for a, b in harmless):
                total += weight
    density = total / len(words) if words else 0.0
    return density / (density + toxicity.HALF_SCORE)


def test_toxicity_scores(spark):
    # Made-up entries; the texts write them with other letters, digits and accents.
    lexicon = toxicity.Lexicon({"snarf": 1.0, "grobbe": 0.5}, ("snarf islands", "grobbery"))
    parts = ["snarf", "SNÁRF", "5n4rf", "ѕnаrf", "snarfing", "xsnarf", "the snarf islands", "snarf island", "grobber", "grobbery", "gr0bbe", "word", "日本", "\n"]
    rng = random.Random(3)
    texts = [" ".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(200)] + ["", None, "word " * 400_000 + "snarf", "snarf"]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(3, texts[3], None), (None, "snarf", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = df.select("doc_id", "text", toxicity.toxicity(df["text"], lexicon).alias("toxicity")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.text is None or len(r.text) < 10_000:
            assert r.toxicity == pytest.approx(plain_toxicity(r.text or "", lexicon)), r.text
    assert 0 < found[202].toxicity < 0.01 and found[203].toxicity > 0.9
    assert toxicity.score_text("the snarf islands", lexicon.automaton()) == 0


def plain_quality(text, net):
    """Each filter at each byte of each chunk, one value at a time."""
    data = text.encode()
    count = max(1, -(-len(data) // quality.BLOCK))
    data += bytes(count * quality.BLOCK + quality.WIDTH - len(data))
    places, filters = range(quality.WIDTH), range(quality.FILTERS)
    answer = lambda at, f: sum(float(net.filters[k, data[at + k], f]) for k in places)
    blocks = [[max(answer(b * quality.BLOCK + i, f) for i in range(quality.BLOCK)) for f in filters] for b in range(count)]
    chunks = [list(map(max, a, b)) for a, b in zip(blocks, blocks[1:])] or blocks
    evidence = [4 * math.tanh((sum(c * w for c, w in zip(chunk, net.weights)) + net.bias) / 4) for chunk in chunks]
    logit = net.combine @ [sum(evidence) / len(evidence), min(evidence), 1]
    return 1 / (1 + math.exp(-logit))


def test_quality_scores(spark):
    rng = np.random.default_rng(2)
    net = quality.Network(rng.normal(0, 0.3, (8, 256, 16)).astype(np.float32), rng.normal(0, 0.5, 16), 0.2, np.array([0.7, 0.4, -0.1]))
    say = lambda n: "".join(rng.choice(list("abc é日\n"), n))
    texts = [say(n) for n in (1, 7, 8, 300, 511, 512, 513, 1500, 1500)] + ["", None]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(8, texts[8], None), (None, texts[3], None), (99, say(3000) * 400, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = df.select("text", quality.quality(df["text"], net).alias("quality")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert 0 <= r.quality <= 1
        if len(r.text or "") < 10_000:
            assert r.quality == pytest.approx(plain_quality(r.text or "", net), abs=1e-4)


@pytest.mark.parametrize("query,label,precision,recall", [(queries.toxic_documents, "toxic", 0.9, 0.85), (queries.document_quality, "quality", 0.95, 0.95)])
def test_held_out_labels(spark, data_root, query, label, precision, recall):
    folder = f"{data_root}/sf0.1"
    found = query(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null").select("doc_id", label)
    pairs = [(r.predicted, r[label]) for r in found.where("held_out").join(labels, "doc_id").collect()]
    right = sum(p == y == 1 for p, y in pairs)
    assert right >= precision * sum(p for p, _ in pairs) and right >= recall * sum(y for _, y in pairs)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.toxic_documents, queries.document_quality):
        assert query(spark, str(tmp_path)).count() == 0


def test_labels_of_held_out_documents_are_not_learned(spark):
    ids = [i for i in range(60) if zlib.crc32(str(i).encode()) % 4 == 2]
    docs = spark.createDataFrame([(i, f"text {i}", None) for i in ids], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in ids], "doc_id long, toxic int")
    with pytest.raises(ValueError):
        toxicity.fit(docs, labels)
