"""Toxicity of texts by a weighted lexicon.

Texts are folded first: case and accents are dropped, look-alike letters of
other scripts and digits written for letters become the letters they stand
for, and everything else becomes a space. An Aho-Corasick automaton then finds
all entries in one pass. An entry matches at the start of a word and so covers
its inflections; a match inside an exception phrase doesn't count. The summed
weights are divided by the number of words.

The lexicon is learned from labelled texts: word beginnings that toxic texts
use and others don't.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from math import log
from zlib import crc32

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import labelled_sample

# Cyrillic and Greek letters that look like Latin ones, each above its twin.
_LOOKALIKES = dict(
    zip(
        "авекмнорстухіјѕԁԛԝһАВЕКМНОРСТУХІЈЅ" + "αεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "abekmhopctyxijsdqwhabekmhopctyxijs" + "aeiknoptuxabezhikmnoptyx",
    )
)
# Digits and signs written for letters. The digit 1 stands for i or l, so l is
# folded to i as well.
_WRITTEN_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "l": "i"}

# Weighted hits per word at which the score is one half.
HALF_SCORE = 0.004
# Bounds of the labelled sample that the lexicon is learned from.
SAMPLE_PER_CLASS = 3000
SAMPLE_CHARS = 24_000_000
# How surprising an entry's toxic texts must be: at 1, no entry is expected to be
# there by chance; less finds rarer words at the price of a few such entries.
_LEAST_SURPRISE = 0.7


class _Folding(dict):
    """A translation table that works out each character when first met."""

    def __missing__(self, code: int) -> str:
        c = _LOOKALIKES.get(chr(code)) or unicodedata.normalize("NFKD", chr(code))[0].lower()
        c = _WRITTEN_FOR.get(c, c)
        folded = c if c.isalpha() else "" if unicodedata.category(c) in ("Mn", "Cf") else " "
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The text as letters and single-character spaces."""
    return text.translate(_FOLDING)


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded word beginnings, and phrases in which they are harmless."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()

    def automaton(self) -> ahocorasick.Automaton:
        made = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            made.add_word(" " + entry, (len(entry) + 1, weight))
        for phrase in self.exceptions:
            words = f" {' '.join(fold(phrase).split())} "
            made.add_word(words, (len(words), None))
        made.make_automaton()
        return made


def score_text(text: str, automaton: ahocorasick.Automaton) -> float:
    """Toxicity from 0 (no entry found, or an empty text) towards 1."""
    words = fold(text).split()
    if not words or not len(automaton):
        return 0.0
    hits, harmless = [], []
    for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
        (harmless if weight is None else hits).append((end - length, end, weight))
    total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in harmless))
    density = total / len(words)
    return density / (density + HALF_SCORE)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text column; null texts score like empty ones."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        automaton = lexicon.automaton()
        return pd.Series([score_text(t, automaton) for t in column], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def _one_of_each(texts: Iterable[str], labels: Iterable[int]) -> list[tuple[set[str], int]]:
    """The distinct words of each text, near copies left out: texts that share
    the long word with the smallest hash count once."""
    found = {}
    for text, label in zip(texts, labels):
        words = set(fold(text).split())
        long_words = [crc32(w.encode("utf-8")) for w in words if len(w) >= 8]
        found.setdefault(min(long_words) if long_words else (len(words), label, text), (words, label))
    return list(found.values())


def _surprise(clean: int, toxic: int, share: float) -> float:
    """Bound on minus the logarithm of the chance that at least ``toxic`` of
    ``clean + toxic`` texts are toxic when a ``share`` of all texts is."""
    n = clean + toxic
    if toxic <= share * n:
        return 0.0
    return toxic * log(toxic / n / share) + (clean * log(clean / n / (1 - share)) if clean else 0.0)


def learn_lexicon(
    texts: Iterable[str],
    labels: Iterable[int],
    exceptions: tuple[str, ...] = (),
    lengths: tuple[int, int] = (4, 9),
    least_share: float = 0.01,
    least_ratio: float = 30.0,
) -> Lexicon:
    """Word beginnings of ``lengths`` letters that at least ``least_share`` of
    the toxic texts (and three) contain, ``least_ratio`` times as often as other texts.

    A beginning gives way to a longer one that nearly as many toxic texts
    contain. Whole words with a chosen beginning that only harmless texts use
    become exceptions.
    """
    known = _one_of_each(texts, labels)
    totals = Counter(label for _, label in known)
    if not totals[0] or not totals[1]:
        return Lexicon({}, exceptions)
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    low, high = lengths
    for words, label in sorted(known, key=lambda k: -k[1]):
        starts = {w[:n] for w in words for n in range(low, min(len(w), high) + 1)}
        for s in starts if label else starts & seen.keys():
            seen[s][label] += 1
    least = max(3, least_share * totals[1])
    ratio = {s: (t / totals[1]) / ((c + 0.5) / totals[0]) for s, (c, t) in seen.items() if t >= least}
    # Among very many beginnings some rare ones stand in toxic texts by chance.
    share, doubt = totals[1] / (totals[0] + totals[1]), _LEAST_SURPRISE * log(max(1, len(seen)))
    ratio = {s: r for s, r in ratio.items() if _surprise(*seen[s], share) > doubt}
    strong = {s for s, r in ratio.items() if r >= least_ratio or (not seen[s][0] and seen[s][1] >= 0.1 * totals[1])}
    extended = {s[:-1] for s in strong if len(s) > low and seen[s][1] >= 0.9 * seen[s[:-1]][1]}
    entries: dict[str, float] = {}
    for s in sorted(strong - extended, key=len):
        if not any(s[:n] in entries for n in range(low, len(s))):
            entries[s] = min(1.0, log(1 + ratio[s]) / log(1 + least_ratio))
    used = [Counter(w for words, label in known if label == v for w in words if any(w[:n] in entries for n in range(low, high + 1))) for v in (0, 1)]
    harmless = tuple(sorted(w for w, n in used[0].items() if n >= 2 and not used[1][w]))
    return Lexicon(entries, exceptions + harmless)


def fit(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn the lexicon from a bounded sample of ``labels.toxic``; an empty one
    where there are no documents."""
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_PER_CLASS, SAMPLE_CHARS)
    return learn_lexicon(sample["text"], sample["label"], exceptions)
