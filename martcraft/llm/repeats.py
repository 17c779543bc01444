"""Remove passages that an earlier document already has, found as repeated runs of short parts of sentences."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcraft.llm.scratch import Scratch
from martcraft.llm.words import mix, slices

RUN_WORDS = 25
PART_WORDS = 6
LONGEST_PART = 12
FEW_WORDS = 6
SECOND_SEED = 1

_WORD = re.compile(r"\S+")
_CLOSED = re.compile(r"[.!?](?!\S)")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _parts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, the number of words up to the end of each part, and up to each text's end.

    A word has two 64-bit hashes, one in each row.  See :func:`sentences` for the parts.
    """
    words, lines, texts_end = [], [], []
    for text in texts:
        for line in text.split("\n"):
            words += line.split()
            lines.append(len(words))
        texts_end.append(len(words))
    texts_end = np.array(texts_end, np.int64)
    if not words:
        return np.empty((2, 0), np.uint64), np.empty(0, np.int64), texts_end
    coded = pa.array(words, pa.large_string()).dictionary_encode()
    distinct, codes = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
    hashes = np.array([[xxhash.xxh3_64_intdigest(w) for w in distinct],
                       [xxhash.xxh3_64_intdigest(w, SECOND_SEED) for w in distinct]], np.uint64)[:, codes]
    closed = np.array([w[-1] in ".!?" for w in distinct])[codes]
    lines = np.array(lines)
    closed[lines[lines > 0] - 1] = True
    before = np.where(closed, np.uint64(0), hashes[0])[:-1]
    pairs = mix(hashes[0] + _STEP * np.concatenate([np.zeros(1, np.uint64), before]))
    ends = np.flatnonzero(closed | (pairs % np.uint64(PART_WORDS) == 0)) + 1
    starts = np.concatenate([[0], ends[:-1]])
    cuts = (ends - starts - 1) // LONGEST_PART
    inner = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts) + 1
    return hashes, np.sort(np.concatenate([ends, np.repeat(starts, cuts) + inner * LONGEST_PART])), texts_end


def sentences(text: str) -> list[tuple[int, int, int]]:
    """Start, end and number of words of the parts of each sentence.

    A sentence ends at a full stop, exclamation or question mark before white
    space, or at a line break.  Inside it, a part ends after every pair of
    words whose hash is divisible by ``PART_WORDS``, so copies of a passage
    are cut alike, whatever stands before them.  A part that would have more
    than ``LONGEST_PART`` words, as where one word is repeated, is cut.
    """
    words = [m.span() for m in _WORD.finditer(text)]
    ends = _parts([text])[1].tolist()
    return [(words[a][0], words[b - 1][1], b - a) for a, b in zip([0, *ends], ends)]


def count_sentences(text: str) -> int:
    """Number of sentences with a word."""
    lines = (line.rstrip() for line in text.split("\n"))
    return len(_CLOSED.findall(text)) + sum(line != "" and line[-1] not in ".!?" for line in lines)


def runs(borders: np.ndarray, stops: np.ndarray, least: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First and last part of the sliding runs of several consecutive parts, in ascending order.

    Part ``k`` has the words from ``borders[k]`` to ``borders[k + 1]``; text
    ``t`` ends before part ``stops[t]``.  For every part: the shortest run from
    it on, and the shortest run up to it, of at least two parts and ``least``
    words, inside its text.  A repeated passage of whole parts with
    ``2 * least`` words is therefore covered completely.
    """
    part = np.arange(len(borders) - 1)
    text = np.searchsorted(stops, part, "right")
    begin, end = np.concatenate([[0], stops])[text], np.asarray(stops)[text]
    last = np.maximum(np.searchsorted(borders, borders[:-1] + least) - 1, part + 1)
    first = np.minimum(np.searchsorted(borders, borders[1:] - least, "right") - 1, part - 1)
    onward, upward = last < end, first >= begin
    upward &= last[np.maximum(first, 0)] != part  # else it is a run from that part on
    found = np.concatenate([part[onward], first[upward]]), np.concatenate([last[onward], part[upward]])
    order = np.lexsort(found[::-1])
    return found[0][order], found[1][order]


def _text_marks(texts: list[str], low_bits: int) -> np.ndarray:
    """A hash of each text in a positive 32-bit number whose ``low_bits`` are free; it tells apart texts of one doc_id."""
    return np.array([xxhash.xxh3_64_intdigest(t) >> 33 + low_bits << low_bits for t in texts], np.int64)


def _length_bits(least: int) -> int:
    """Bits that the number of parts of a run of ``least`` words needs."""
    return max(least, 2).bit_length()


def _again(marks: np.ndarray, texts: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which runs begin after the end of the first run of their text with the same hashes."""
    order = np.argsort(marks[0], kind="stable")  # runs with one hash stay in their order, text by text
    same = (np.diff(marks[0][order].view(np.int64)) == 0) & (np.diff(texts[order]) == 0)
    leader = order[np.maximum.accumulate(np.where(np.concatenate([[False], same]), 0, np.arange(len(order))))]
    again = np.zeros(len(order), bool)
    again[order] = (first[order] > last[leader]) & (marks[1][order] == marks[1][leader])
    return again


def _spans(docs: DataFrame, least: int) -> DataFrame:
    """doc_id, span and check (two hashes), first, more and again (repeats an earlier run of its own document).

    more: how many parts follow the first one, with the text's mark above it in the same number, as this is the
    operator's largest table.
    """
    names = ["doc_id", "span", "check", "first", "more", "again"]
    length_bits = _length_bits(least)

    def spans(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                hashes, ends, texts_end = _parts(texts)
                if not len(ends):
                    continue
                powers = np.cumprod(np.full(len(hashes[0]) + 1, _STEP))
                back = np.cumprod(np.full(len(hashes[0]) + 1, _STEP_BACK))
                borders = np.concatenate([[0], ends])
                stops = np.searchsorted(borders, texts_end)
                first, last = runs(borders, stops, least)
                start, marks = borders[first], []
                for row in hashes:
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(row * powers[:-1])])
                    marks.append(mix((sums[borders[last + 1]] - sums[start]) * back[start]))
                text = np.searchsorted(stops, first, "right")
                again = _again(np.array(marks), text, first, last)
                begin = np.concatenate([[0], stops])[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), *(pa.array(m.view(np.int64)) for m in marks),
                     pa.array((first - begin).astype(np.int32)), pa.array((_text_marks(texts, length_bits)[text] + last - first).astype(np.int32)),
                     pa.array(again)],
                    names=names)

    return docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        spans, "doc_id long, span long, check long, first int, more int, again boolean")


def drop_repeated_passages(docs: DataFrame, least_words: int = RUN_WORDS) -> DataFrame:
    """The documents without the parts of sentences that lie in a repeated run, but for its first occurrence.

    Every run of several consecutive parts (see :func:`sentences` and
    :func:`runs`) is hashed to 128 bits and compared with all runs of all documents.  So a
    passage may begin and end inside a sentence; a few words at such an edge,
    less than a part, stay.  So does what a sentence shares by chance with
    another one beside the passage: a sentence that would lose fewer than
    ``FEW_WORDS`` words, but not all, stays whole.  The document with the least doc_id keeps a
    repeated run; inside one document the first place keeps it.
    All columns stay, ``text`` is shortened, and an n_chars column follows it.
    Two columns are added: n_sentences, and n_removed, the sentences removed
    whole or in part.  A text that an earlier
    document has whole becomes empty.  Null texts and documents without an id
    stay as they are, with null counts.  Rows with one doc_id count as one
    document: what they share stays in each, and each loses only what its own
    text repeats.

    The first owner of a run is a map-side minimum, so a passage that a third
    of all documents share costs each task one row; the owners are saved before
    they are joined back, and adaptive execution splits the joined run.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    spans = _spans(docs, least_words)
    owners = scratch.save(
        spans.groupBy("span", "check").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"))
        .filter("owner < other").drop("other"), "owners")
    covered = scratch.save(
        spans.join(owners, ["span", "check"], "left").filter("again or doc_id > owner")
        .groupBy(F.col("doc_id").alias("__doc"))
        .agg(F.collect_set(F.struct("first", "more")).alias("__covered")), "covered")
    schema = docs.drop("n_sentences", "n_removed").schema.add(
        "n_sentences", T.IntegerType()).add("n_removed", T.IntegerType())
    names = schema.names
    length_bits = _length_bits(least_words)

    def cut(batches):
        for batch in batches:
            texts, counts, removed = [], [], []
            for doc, text, runs_ in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "__covered"))):
                if text is None or doc is None:
                    texts.append(text), counts.append(None), removed.append(None)
                    continue
                mark = int(_text_marks([text], length_bits)[0]) if runs_ else 0
                runs_ = runs_ and [(r["first"], r["more"] % (1 << length_bits)) for r in runs_
                                   if r["more"] >> length_bits == mark >> length_bits]
                if not runs_:
                    texts.append(text), counts.append(count_sentences(text)), removed.append(0)
                    continue
                parts = sentences(text)
                after = [*(a for a, _, _ in parts[1:]), len(text)]
                closed = [text[b - 1] in ".!?" or "\n" in text[b:a] for (_, b, _), a in zip(parts, after)]
                number = list(accumulate(closed[:-1], initial=0))
                gone = {k for first, more in runs_ for k in range(first, first + more + 1)}
                size, lost = Counter(), Counter()
                for k, (_, _, n) in enumerate(parts):
                    size[number[k]] += n
                    lost[number[k]] += n * (k in gone)
                gone = {k for k in gone if lost[number[k]] >= min(FEW_WORDS, size[number[k]])}
                kept, at = [], 0
                for k in sorted(gone):
                    kept.append(text[at:parts[k][0]])
                    at = after[k]
                texts.append("".join([*kept, text[at:]]).strip() if gone else text)
                counts.append(number[-1] + 1), removed.append(len({number[k] for k in gone}))
            new = {"text": pa.array(texts, batch.column("text").type), "n_sentences": pa.array(counts, pa.int32()),
                   "n_removed": pa.array(removed, pa.int32())}
            if "n_chars" in names:
                old = batch.column("n_chars")
                new["n_chars"] = pa.array([len(t) if r else n for t, r, n in zip(texts, removed, old.to_pylist())], old.type)
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names=names)

    return (docs.drop("n_sentences", "n_removed").join(covered, docs["doc_id"] == covered["__doc"], "left")
            .drop("__doc").mapInArrow(cut, schema))
