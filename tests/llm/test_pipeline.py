"""The corpus pipeline from raw documents to packed sequences."""

import os
import random
from collections import defaultdict

import numpy as np

import corpus_pipeline


def test_planted_passages_go_and_clean_documents_stay(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(12)
    # Invented words; the four last ones are made up to be toxic.
    words = ["".join(rng.choices("abcdefghimnoprstuv", k=rng.randrange(2, 11))) for _ in range(9000)]
    bad = ["snarfwump", "grobbelak", "wuzzlequip", "drokkimut"]
    say = lambda n: " ".join(rng.choices(words, k=n))
    rude = lambda n: " ".join(rng.choices([*bad, *rng.choices(words, k=8)], k=n))
    clean = {i: say(rng.randrange(60, 400)) for i in range(150)}
    passages = [say(n) for n in (51, 55, 60, 65)]
    planted = {1000 + i: f"{say(60)} {passages[i % 4]} {say(70)}" for i in range(24)}
    toxic = {2000 + i: rude(120) for i in range(60)}
    copies = {3000 + i: clean[i] for i in range(10)}
    texts = clean | planted | toxic | copies | {4000: None, 4001: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *list(toxic)[:40]]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    ids = defaultdict(bytes)
    places = defaultdict(list)
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        ends = [offset + length for offset, length in sorted(held)]
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(held)] and ends[-1] <= 4096

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = lambda text: [*whole.encode(text, add_special_tokens=False).ids, 1]
    found = {i: np.frombuffer(x, "<u4").tolist() for i, x in ids.items()}
    assert set(found) == {*clean, *planted, 4000}
    assert all(found[i] == tokens(text) for i, text in clean.items())
    for i, text in planted.items():
        start, _, end = text.partition(passages[i % 4])
        assert len(found[i]) <= len(tokens(start + end)) + 8 and found[i][:20] == tokens(start)[:20]
