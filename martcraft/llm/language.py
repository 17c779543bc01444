"""Language identification with hyperdimensional letter vectors."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.words import slices

DIMENSIONS = 1024
SLICE_CHARS = 2_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=None)
def _vector(code: int) -> np.ndarray:
    """The random vector of -1 and 1 that stands for a letter, always the same one."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of three letters or word borders: text, trigram and count of each pair, and the trigrams' vectors.

    Texts are lower-cased; what is no letter is a border between words.  The
    letters' vectors, turned by their place in the run, are multiplied.
    """
    padded = [f" {t.lower()} " if t else " " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)
    text = np.repeat(np.arange(len(padded)), [len(t) for t in padded])
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (text[1:] != text[:-1])
    codes, text = codes[kept], text[kept]
    alphabet = np.flatnonzero(np.bincount(codes))
    place = np.zeros(alphabet[-1] + 1 if len(alphabet) else 1, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    letter, size = place[codes], len(alphabet)
    run = (letter[:-2] * size + letter[1:-1]) * size + letter[2:]
    same = text[2:] == text[:-2]
    distinct, run = np.unique(run[same], return_inverse=True)
    pairs, counts = np.unique(text[2:][same] * max(len(distinct), 1) + run, return_counts=True)
    vectors = np.stack([_vector(int(c)) for c in alphabet]) if size else np.empty((0, DIMENSIONS), np.int8)
    first, second, third = distinct // (size * size or 1), distinct // (size or 1) % (size or 1), distinct % (size or 1)
    bound = np.roll(vectors, 2, 1)[first] * np.roll(vectors, 1, 1)[second] * vectors[third]
    return pairs // max(len(distinct), 1), pairs % max(len(distinct), 1), counts, bound.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector per text: the sum of its trigram vectors; zero without a letter."""
    text, trigram, counts, vectors = _trigrams(texts)
    table = np.zeros((len(texts), len(vectors)), np.float32)
    table[text, trigram] = counts
    return table @ vectors


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language in ``docs`` (text, lang): the sum of its trigram vectors.

    Rows without a language teach nothing.  Every task adds up its own texts
    first; the driver gets one vector for each language.
    """
    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in slices(whole, "text", SLICE_CHARS):
                langs = batch.column("lang").dictionary_encode()
                text, trigram, counts, vectors = _trigrams(batch.column("text").to_pylist())
                names, lang = langs.dictionary.to_pylist(), langs.indices.to_numpy()[text]
                for i, name in enumerate(names):
                    own = lang == i
                    total = np.bincount(trigram[own], counts[own], len(vectors)) @ vectors.astype(np.float64)
                    sums[name] = sums.get(name, 0) + total
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * DIMENSIONS), "at": pa.array(range(DIMENSIONS), pa.int32()),
                                              "value": pa.array(np.rint(total).astype(np.int64))})

    parts = docs.filter("lang is not null").select("text", "lang").mapInArrow(bundle, "lang string, at int, value long")
    rows = (parts.groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("values")).collect())
    return {r["lang"]: np.array([v["value"] for v in r["values"]], np.float64) for r in sorted(rows)}


def predict_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred, the language whose prototype has the highest cosine with the text, and score.

    ``score`` is that cosine, 0 at least.  A text that is null or has no letter
    gets 'und' and 0, as does every text if nothing was learned.  Equal cosines
    go to the first language by name.  Only the text is read; earlier columns
    of these names are replaced and all others kept.
    """
    names = [n for n, p in prototypes.items() if p.any()]
    unit = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names], np.float32).reshape(-1, DIMENSIONS)
    kept = docs.drop("lang_pred", "score")

    def predict(batches):
        for whole in batches:
            for batch in slices(whole, "text", SLICE_CHARS):
                vectors = text_vectors(batch.column("text").to_pylist())
                length = np.linalg.norm(vectors, axis=1)
                known = (length > 0) & bool(names)
                cosine = (vectors @ unit.T) / np.where(known, length, 1)[:, None] if names else np.zeros((len(length), 1))
                best = cosine.argmax(1)
                score = np.clip(cosine[np.arange(len(best)), best], 0, 1)
                lang = pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string())
                yield batch.append_column("lang_pred", lang).append_column(
                    "score", pa.array(np.where(known, score, 0).astype(np.float64)))

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(predict, schema)
