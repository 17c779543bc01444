"""Phrases whose words stand together far more often than apart (collocations), for each language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcraft.llm.scratch import Scratch
from martcraft.llm.words import mix, slices

BREAK = "."
FILTER_BITS = 27  # the filter of frequent phrases has 2 ** 27 bits (16 MiB), however large the corpus
PART_PHRASES = 1 << 30  # most phrase occurrences summarised together
SLICE_BYTES = 8_000_000
COUNTED_PHRASES = 500_000  # phrases whose counts a task adds up before it hands them on


def _cleaned() -> bytes:
    """Byte map: A-Z to lower case, marks and line ends to BREAK, tabs to spaces."""
    table = bytearray(range(256))
    for c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        table[c] = c + 32
    for c in b".,;:!?\n\v\f\r":
        table[c] = ord(BREAK)
    table[ord("\t")] = ord(" ")
    return bytes(table)


class Words:
    """The words of a batch of texts (columns text, as bytes, and lang) in one row, with breaks between pieces."""

    table = _cleaned()

    def __init__(self, batch: pa.RecordBatch):
        mark = BREAK.encode()
        texts = [((t or b"").translate(self.table).replace(mark, b" . ") + b" .").lstrip()
                 for t in batch.column("text").to_pylist()]
        lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        words = lists.flatten().dictionary_encode()
        self.words = words.dictionary.to_pylist()
        self.codes = words.indices.to_numpy()
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(lists.offsets.to_numpy()))
        self.breaks = self.codes == self.words.index(BREAK) if self.words else np.empty(0, bool)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: where such phrases begin, and their 64-bit hashes (by language)."""
        def hashes(values):
            return pd.util.hash_array(np.array(values, object), categorize=False) if values else np.empty(0, np.uint64)

        word = hashes(self.words)[self.codes]
        total, inside = hashes(self.langs)[self.lang], ~self.breaks
        for size in range(1, longest + 1):
            if size > 1:
                total, inside = total[:-1], inside[:-1] & ~self.breaks[size - 1:]
            total = total * np.uint64(0x9E3779B97F4A7C15) + word[size - 1:]
            at = np.flatnonzero(inside)
            yield size, at, mix(total[at])


class FrequentKeys:
    """A Misra-Gries summary: counts of the keys that may occur ``threshold`` times or more.

    It keeps about ``capacity`` counters.  When there are more, the count of
    the first one beyond capacity is taken off all, and empty counters go.
    With a capacity above all occurrences divided by the threshold, this can't
    take ``threshold`` off any key, so each frequent key survives.  Were the
    capacity too small, the summary would grow instead of losing one.
    Summaries can be merged in any order.
    """

    def __init__(self, capacity: int, threshold: int):
        self.capacity, self.threshold = capacity, threshold
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.taken = self.waiting = 0
        self.added: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.added.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(self.capacity, len(self.keys)):
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self.added]])
        counts = np.concatenate([self.counts, *[c for _, c in self.added]])
        self.added, self.waiting = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        beyond = len(self.keys) - self.capacity
        if beyond > 0:
            off = int(np.partition(self.counts, beyond - 1)[beyond - 1])
            if self.taken + off < self.threshold:
                left = self.counts > off
                self.taken += off
                self.keys, self.counts = self.keys[left], self.counts[left] - off

    def frequent(self) -> np.ndarray:
        """All keys that occurred ``threshold`` times, and perhaps some others."""
        self._merge()
        return self.keys[self.counts + self.taken >= self.threshold]


def _frequent_filter(docs: DataFrame, threshold: int, longest: int) -> np.ndarray:
    """A bit for every phrase hash (its first bits), set if such a phrase may be frequent.

    Hash ranges are summarised apart, each by one task: its range and the next
    32 bits stand for a phrase.  Two phrases with equal bits only make the
    filter pass more.
    """
    spark = docs.sparkSession
    # A phrase of each length may begin at every second byte.
    most = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] * longest // 2
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_bits = min(FILTER_BITS - 3, max(tasks - 1, most // PART_PHRASES).bit_length())
    capacity = (most >> part_bits) // threshold + 1

    def summarise(batches):
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                found = np.concatenate([h for _, _, h in Words(batch).phrases(longest)])
                found, counts = np.unique(found >> np.uint64(32 - part_bits), return_counts=True)
                parts = (found >> np.uint64(32)).astype(np.int64)
                at = np.flatnonzero(np.diff(parts, prepend=-1))
                ends = [*at[1:], len(parts)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(parts[at], pa.int32()),
                    "keys": pa.array([found[a:b].astype("<u4").tobytes() for a, b in zip(at, ends)], pa.binary()),
                    "counts": pa.array([counts[a:b].astype("<u4").tobytes() for a, b in zip(at, ends)], pa.binary())})

    def merge(batches):
        summaries: dict[int, FrequentKeys] = {}
        for batch in batches:
            for part, keys, counts in zip(*[batch.column(n).to_pylist() for n in ("part", "keys", "counts")]):
                summaries.setdefault(part, FrequentKeys(capacity, threshold)).add(
                    np.frombuffer(keys, "<u4"), np.frombuffer(counts, "<u4").astype(np.int64))
        for part, summary in summaries.items():
            bits = np.zeros(1 << (FILTER_BITS - part_bits), bool)
            bits[summary.frequent() >> np.uint32(32 - FILTER_BITS + part_bits)] = True
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    found = (docs.mapInArrow(summarise, "part int, keys binary, counts binary")
             .repartition(1 << part_bits, "part").mapInArrow(merge, "part int, bits binary"))
    bits = np.zeros((1 << part_bits, 1 << (FILTER_BITS - part_bits - 3)), np.uint8)
    for r in found.collect():
        bits[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return bits


def phrase_counts(docs: DataFrame, min_count: int = 100, longest: int = 5) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words that occur ``min_count`` times in a language.

    Columns lang, phrase (words joined by spaces) and n; the phrase '' has the
    number of all words.  A first pass finds what may be frequent, the second
    counts just that.  Texts are lower-cased (A-Z), cut into pieces at
    ``.,;:!?`` and line ends, and pieces into words at spaces and tabs.  Null
    texts count as empty and a null language as 'und'.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    bits = _frequent_filter(texts, min_count, longest)
    part_bits = len(bits).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches):
        known, totals = shared.value, Counter()

        def flush():
            out = pa.RecordBatch.from_pydict({
                "lang": pa.array([lang for lang, _ in totals], pa.string()),
                "phrase": pa.array([phrase for _, phrase in totals], pa.string()),
                "n": pa.array(list(totals.values()), pa.int64())})
            totals.clear()
            return out

        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                text, found = Words(batch), Counter()
                for size, at, hashes in text.phrases(longest):
                    bit = hashes >> np.uint64(64 - FILTER_BITS)
                    part, bit = bit >> np.uint64(FILTER_BITS - part_bits), bit & np.uint64((1 << (FILTER_BITS - part_bits)) - 1)
                    byte = known[part.astype(np.int64), (bit >> np.uint64(3)).astype(np.int64)]
                    at = at[(byte << (bit & np.uint64(7)).astype(np.uint8)) & 0x80 != 0]
                    found.update(zip(text.lang[at].tolist(), *[text.codes[at + i].tolist() for i in range(size)]))
                for lang, n in enumerate(np.bincount(text.lang[~text.breaks], minlength=len(text.langs))):
                    found[(lang,)] = int(n)
                for (lang, *codes), n in found.items():
                    totals[text.langs[lang], " ".join([text.words[c] for c in codes])] += n
                if len(totals) > COUNTED_PHRASES:
                    yield flush()
        yield flush()

    return (texts.mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= min_count) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, most: int | None = 2000, min_count: int = 100, longest: int = 5,
                 absorbed_percent: int = 100) -> DataFrame:
    """The phrases of 2 to ``longest`` words of each language that hold together best.

    A phrase is cut in two where its parts explain it best: with a occurrences
    of the phrase, l and r of its parts and n words in all, its score is the
    least floor(1000 * a * n / (l * r)); ties go to the shorter first part.
    Phrases inside a longer frequent one go if that has ``absorbed_percent``
    of their occurrences.  The first ``most`` of each language (None: all) are
    returned: lang, rank, phrase, a, l, r, n, score.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    counts = scratch.save(phrase_counts(docs, min_count, longest), "counts")
    words = F.split("phrase", " ", -1)
    phrases = counts.filter("phrase != ''").select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).filter(
        F.size("words") > 1)

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    totals = counts.filter("phrase = ''").select("lang", F.col("n").alias("total"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "total")}
    score = F.expr("(a * total * 1000) div (l * r)")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .join(totals, "lang").withColumns(exact).withColumn("score", score)
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("best")))

    inside = phrases.filter(F.size("words") > 2).select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), "
        "i -> array_join(slice(words, i, s), ' '))))")).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("best.a") * absorbed_percent)).select(
        "lang", "phrase", *[F.col(f"best.{c}").cast("long").alias(c) for c in ("a", "l", "r", "score")],
        F.col("best.total").cast("long").alias("n"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    if most is not None:  # the best of each share first, so that no task sorts a whole language
        share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(1000))).orderBy(*order)
        kept = kept.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= most)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    if most is not None:
        ranked = ranked.filter(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
