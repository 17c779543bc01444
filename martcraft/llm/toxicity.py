"""Toxicity scores from a weighted lexicon matched by Aho-Corasick on folded text."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcraft.llm.scratch import Scratch
from martcraft.llm.words import slices

MAX_EXAMPLES = 20_000
PHRASE_WORDS = (2, 3)
PREFIXES = range(4, 9)

# Cyrillic and Greek letters that look like Latin ones, the Latin ones below them, and invisible characters.
_LOOKALIKES = str.maketrans("авеіјкмнорсԛѕтухԁɡαβεικνορτυχ", "abeijkmhopcqstyxdgabeiknoptux", "­​‌‍⁠﻿")
_ODD_LETTER = re.compile("[­ɑ-ɡͰ-ԯ​-‍⁠﻿]")
# Digits and signs written for letters.
_DIGIT_LETTERS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_DIGIT_IN_WORD = re.compile(r"(?<=[^\W\d_])[0134578@$](?=[^\W_])|(?<![^\W_])[0134578@$](?=[^\W\d_])|(?<=[0134578@$])[0134578@$](?=[^\W\d_])")
_SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def fold(text: str | None) -> str:
    """Lower-cased text with one space for each run of ASCII signs, look-alike letters and digit spellings undone."""
    text = (text or "").lower()
    if _ODD_LETTER.search(text):
        text = text.translate(_LOOKALIKES)
    text = _DIGIT_IN_WORD.sub(lambda m: _DIGIT_LETTERS[m[0]], text)
    return f" {' '.join(text.encode('utf-8', 'replace').translate(_SPACES).decode().split())} "


def terms(folded: str) -> set[str]:
    """What the lexicon can hold of a text: its whole words and their beginnings, each after a space."""
    found = set()
    for word in set(folded.split()):
        found.add(f" {word} ")
        found.update(f" {word[:k]}" for k in PREFIXES if k < len(word))
    return found


@dataclass
class Lexicon:
    """Weighted terms and the curve that turns their sum in a text into a probability.

    A term with weight 0 is an exception, a word or a phrase of several words:
    where it matches, the terms that begin inside it do not count.
    """

    weights: dict[str, float]
    curve: list[float] = field(default_factory=lambda: [-3.0, 0.0, 0.0, 0.0])

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return {"weights": self.weights, "curve": self.curve, "_automaton": None}

    def hits(self, folded: str) -> dict[int, float]:
        """Weight of the longest term that matches at each place."""
        if not self.weights:
            return {}
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(term, (len(term), weight))
            self._automaton.make_automaton()
        found, phrases = {}, []
        for end, (size, weight) in self._automaton.iter(folded):
            found[end - size] = weight  # a longer term at the same place ends later
            if not weight:
                phrases.append((end - size, end))
        for start, end in phrases:
            # The last character of a phrase is the space that the next word begins with.
            for at in range(start + 1, end - 1):
                found.pop(at, None)
        return found

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """1, the terms' weight, that weight for each hundred words, and the length."""
        folded = fold(text)
        weight, n = sum(self.hits(folded).values()), folded.count(" ") + 1
        return 1.0, math.log1p(weight), math.log1p(100 * weight / n), math.log(n) / 10

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 4) @ np.array(self.curve)
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def phrases_around(folded: str, lexicon: Lexicon) -> set[str]:
    """All phrases of ``PHRASE_WORDS`` words of a text that have a term of the lexicon in them."""
    places = [at + 1 for at, weight in lexicon.hits(folded).items() if weight]
    if not places:
        return set()
    words = folded.split()
    hits = [folded.count(" ", 0, at) for at in places]
    return {f" {' '.join(words[first:first + n])} " for hit in hits for n in PHRASE_WORDS
            for first in range(max(0, hit - n + 1), min(hit, len(words) - n) + 1)}


def _fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.5) -> list[float]:
    """Logistic regression by Newton steps."""
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        ridge = penalty * np.eye(x.shape[1])
        ridge[0, 0] = 1e-6
        b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ b)
    return [float(v) for v in b]


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Lexicon:
    """Learn terms, exceptions and the score curve from labelled documents.

    ``labels`` has doc_id and toxic (0 or 1).  At most about ``max_examples``
    labelled documents, chosen by a hash of the id, are learned from.  A term must occur in
    0.3 % of the toxic ones, which bounds the lexicon.  Longer words and phrases around a term
    that clean examples have more often are exceptions.  Rows without id or label are ignored, and a
    document with several labels is toxic if any says so.  Without a toxic and
    a clean example the lexicon is empty and every score low.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = known.count()
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, total))) < max_examples)
    examples = scratch.save(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "examples")
    classes = {r["toxic"]: r["n"] for r in examples.groupBy((F.col("toxic") > 0).cast("int").alias("toxic"))
               .agg(F.count("*").alias("n")).collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})

    def counted(found: Callable[[str], set[str]]) -> DataFrame:
        """How many toxic and clean examples have each string that ``found`` sees in a folded text, and its weight."""
        def count(batches):
            for whole in batches:
                for batch in slices(whole, "text"):
                    seen = Counter(), Counter()
                    for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                        seen[label > 0].update(found(fold(text)))
                    names = list(seen[0].keys() | seen[1].keys())
                    yield pa.RecordBatch.from_pydict({
                        "term": pa.array(names, pa.string()), "toxic": pa.array([seen[1][t] for t in names], pa.int64()),
                        "clean": pa.array([seen[0][t] for t in names], pa.int64())})

        return scratch.save(
            examples.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter(F.col("toxic") + F.col("clean") >= 3).withColumn("weight", weight), "terms")

    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    counts = counted(terms)
    least = max(3, round(0.003 * toxic))
    lexicon = counts.filter((F.col("toxic") >= least) & (F.col("weight") > 2.5))
    weights = {r["term"]: r["weight"] for r in lexicon.collect()}
    # A clean longer word under a toxic beginning is an exception.
    begins = F.explode(F.transform(F.sequence(F.lit(PREFIXES[0] + 1), F.lit(PREFIXES[-1] + 1)),
                                   lambda k: F.substring("term", F.lit(1), k)))
    exceptions = (counts.filter((F.col("weight") < 0) & (F.col("clean") >= 3)).select("term", "clean", begins.alias("begin"))
                  .filter("begin != term").join(lexicon.select(F.col("term").alias("begin")), "begin", "left_semi")
                  .select("term").distinct())
    weights |= {r["term"]: 0.0 for r in exceptions.collect()}
    single = Lexicon(weights)
    phrases = counted(lambda folded: phrases_around(folded, single)).filter("weight < 0 and clean >= 3")
    found = Lexicon(weights | {r["term"]: 0.0 for r in phrases.select("term").collect()})

    def measure(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                x = np.array([found.features(t) for t in batch.column("text").to_pylist()]).reshape(-1, 4)
                yield pa.RecordBatch.from_pydict({"x": pa.array(list(x), pa.list_(pa.float64())),
                                                  "toxic": batch.column("toxic").cast(pa.int64())})

    rows = examples.mapInArrow(measure, "x array<double>, toxic long").collect()
    found.curve = _fit_curve(np.array([r["x"] for r in rows]), np.array([float(r["toxic"] > 0) for r in rows]))
    return found


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every row.

    The score sees the whole text and nothing else: the weight of the matched
    terms, also for the text's length.  Null and empty texts get the score of a
    text without terms.  Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text").to_pylist()))],
                    names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, docs.select("doc_id").schema.add("score", T.DoubleType()))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, limit: float = 0.5) -> DataFrame:
    """The documents with a score under ``limit``; rows are judged one by one and columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def keep(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                yield batch.filter(pa.array(shared.value.scores(batch.column("text").to_pylist()) < limit))

    return docs.mapInArrow(keep, docs.schema)
