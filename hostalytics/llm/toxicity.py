"""Toxic documents, found by a weighted lexicon of word stems.

The lexicon is learned from labelled documents, matched by an Aho-Corasick
automaton after look-alike letters and digits are folded to plain letters, and
the weight found is set against the text's length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostalytics.llm.components import cut

#: Letters of other scripts, ligatures and signs that stand for Latin letters, then digits and signs used in their place.
LOOK_ALIKES = {"а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
               "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
               "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ß": "ss", "ø": "o", "ł": "l", "æ": "ae", "œ": "oe"}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
MARKS = re.compile("[̀-ͯ​-‍­]+")
WORD = re.compile(r"[^\W_]+")
SHORTEST, LONGEST = 3, 12


def plain(text: str) -> str:
    """Lower case without accents, look-alike letters as Latin ones."""
    text = text.lower()
    if not text.isascii():
        text = MARKS.sub("", unicodedata.normalize("NFKD", text)).lower()  # only now are styled capitals letters
        for sign, letter in LOOK_ALIKES.items():
            text = text.replace(sign, letter)
    return text


def letters(text: str) -> str:
    """Letters for the digits and signs that are used in their place; all signs keep their positions."""
    for sign, letter in DIGITS.items():
        text = text.replace(sign, letter)
    return text


def fold(text: str) -> str:
    return letters(plain(text))


@dataclass(frozen=True)
class Lexicon:
    """Word stems with their weights, phrases in which they are harmless, and the line from density to score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(stem, (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def hits(text: str, automaton: ahocorasick.Automaton, unfolded: str | None = None) -> list[tuple[int, int, float]]:
    """(start, end, weight) of the stems that begin a word of a folded text and lie in no exception phrase.

    With the ``unfolded`` plain text a word also begins after a digit or sign that only looks like a letter.
    """
    unfolded = unfolded or text
    if not len(automaton):
        return []
    found, harmless = [], []
    for last, (size, weight) in automaton.iter(text):
        start = last + 1 - size
        if start and unfolded[start - 1].isalpha():
            continue
        if weight is None:
            harmless.append((start, last + 1))
        else:
            found.append((start, last + 1, weight))
    if harmless:
        covered = np.array(harmless)
        found = [x for x in found if not ((covered[:, 0] <= x[0]) & (covered[:, 1] >= x[1])).any()]
    return found


def density(text: str, found: list[tuple[int, int, float]]) -> float:
    """Weight found per thousand characters on a log scale; short texts count as 200 characters."""
    return math.log1p(1000 * sum(w for _, _, w in found) / max(len(text), 200))


def _around(text: str, start: int) -> list[str]:
    """The word at a place together with its left and with its right neighbour."""
    end = WORD.match(text, start).end()
    left, right = re.search(r"[^\W_]+\s+$", text[max(0, start - 40):start]), re.match(r"\s+[^\W_]+", text[end:end + 40])
    return [text[start - len(m[0]) if side else start:end if side else end + len(m[0])] for side, m in ((1, left), (0, right)) if m]


def _group(words: list[str]) -> int:
    """The smallest hash of five-word shingles: near copies mostly agree on it, so that they count once."""
    return min((xxhash.xxh64_intdigest(" ".join(words[i:i + 5])) for i in range(max(1, len(words) - 4))), default=0) >> 1


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(toxic, text) of at most ``most`` labelled documents, half of them toxic where there are enough; near copies come once.

    Which documents are read follows from a hash of their ids.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = lambda toxic: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(pick(0).union(pick(1))), "doc_id")
    group = F.pandas_udf(lambda texts: texts.map(lambda t: _group(t.split())), T.LongType())
    return rows.groupBy("toxic", group("text").alias("copies")).agg(F.min("text").alias("text")).select(F.col("toxic").cast("int"), "text")


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often words begin with a stem in toxic and clean texts, and how many toxic texts hold it; the empty stem counts all words."""
    for batch in batches:
        bad, good, texts = Counter(), Counter(), Counter()
        for toxic, text in zip(batch["toxic"], batch["text"]):
            own: Counter[str] = Counter()
            for word, n in Counter(WORD.findall(fold(text))).items():
                for end in (0, *range(SHORTEST, min(len(word), LONGEST) + 1)):
                    own[word[:end]] += min(n, 5)  # a text that repeats itself isn't told from one that doesn't
            (bad if toxic else good).update(own)
            texts.update(own.keys() if toxic else ())
        stems = list(bad | good)
        yield pd.DataFrame({"stem": stems, "bad": [bad[s] for s in stems], "good": [good[s] for s in stems], "texts": [texts[s] for s in stems]})


def learn(docs: DataFrame, labels: DataFrame, most: int = 10_000, support: float = 0.02, ratio: float = 8.0, gain: float = 30.0) -> Lexicon:
    """Learn a lexicon from labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``most`` labelled documents are read, near copies once. A stem is a
    word's beginning that at least the share ``support`` of the toxic texts hold
    (four at least), and that is ``ratio`` times as frequent there as in the clean
    ones; the logarithm is its weight, and weight times occurrences is at least
    ``gain``. Without toxic examples the lexicon is empty and nothing is toxic.
    """
    sample = cut(labelled_sample(docs, labels, most))
    sums = [F.sum(c).alias(c) for c in ("bad", "good", "texts")]
    held = sample.mapInPandas(_count_stems, "stem string, bad long, good long, texts long").groupBy("stem").agg(*sums)
    held = cut(held.where("texts >= 4 or stem = ''"))
    words = held.where("stem = ''").first()
    if words is None or not words.texts:
        return Lexicon()
    weight = F.log((F.col("bad") + 0.5) / (words.bad + 1) * (words.good + 1) / (F.col("good") + 0.5))
    stems = held.where(F.col("texts") >= support * words.texts).withColumn("weight", weight)
    stems = stems.where((F.col("weight") >= math.log(ratio)) & (F.col("weight") * F.col("bad") >= gain))
    return _calibrate(sample, _choose({r.stem: (r.bad, r.weight) for r in stems.collect()}))  # bounded by the sample


def _choose(stems: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Of stems that begin one another, the one with the greatest weight times occurrences."""
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for stem in sorted(stems, key=lambda s: (-stems[s][0] * stems[s][1], -len(s), s)):
        own = [stem[:n] for n in range(SHORTEST, len(stem) + 1)]
        if stem not in beginnings and not any(s in chosen for s in own):
            chosen[stem] = stems[stem][1]
            beginnings.update(own)
    return chosen


def _calibrate(sample: DataFrame, weights: dict[str, float]) -> Lexicon:
    """Find harmless phrases, and fit a logistic curve of the density over the sample."""
    automaton = Lexicon(weights).automaton

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = automaton()
        for batch in batches:
            texts = [fold(t) for t in batch["text"]]
            found = [hits(t, known) for t in texts]
            yield pd.DataFrame({"toxic": batch["toxic"], "density": [density(t, f) for t, f in zip(texts, found)],
                                "phrases": [list({p for s, _, _ in f for p in _around(t, s)}) for t, f in zip(texts, found)]})

    rows = sample.mapInPandas(measure, "toxic int, density double, phrases array<string>").toPandas()  # bounded by the sample
    used = {label: Counter(p for ps in part["phrases"] for p in ps) for label, part in rows.groupby("toxic")}
    harmless = frozenset(p for p, n in used.get(0, {}).items() if n >= 3 and not used.get(1, {}).get(p))
    slope, offset = _logistic(rows["density"].to_numpy(), rows["toxic"].to_numpy())
    return Lexicon(weights, harmless, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Slope and offset by Newton steps."""
    design, beta = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), design.T @ (y - p) - ridge * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def score(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity of a text column from 0 to 1; null and empty texts get the score of a text without hits."""
    @F.pandas_udf(T.DoubleType())
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            found = (density(t, hits(letters(t), automaton, t)) for t in map(plain, texts))
            yield pd.Series([1 / (1 + math.exp(-lexicon.slope * d - lexicon.offset)) for d in found], dtype=float)

    return run(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no label is learned from; null ids never do."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(score(F.col(text_col), lexicon) < threshold)
