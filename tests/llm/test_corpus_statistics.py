"""Phrases, languages and conversation openings against plain versions."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martcraft.llm import jobs
from martcraft.llm.language import learn_languages, predict_languages, text_vectors
from martcraft.llm.phrases import FrequentKeys, collocations
from martcraft.llm.prefix_trie import ROOT, id_list_digests, prefix_trie


def plain_collocations(rows, most, min_count, longest, percent):
    """Rows (lang, text) to the expected result, counted phrase by phrase."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, words[i:i + k]) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    inside = Counter()
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, words[i:i + size])
                inside[part] = max(inside[part], a)
    scored = {}
    for (lang, words), a in frequent.items():
        if 100 * inside[lang, words] >= percent * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, phrase.decode(), -a, x, y, totals[lang], -score)
            for lang, found in scored.items() for i, (score, a, phrase, x, y) in enumerate(sorted(found)[:most])}


@pytest.mark.parametrize("folder, settings", [("odd", (50, 3, 5, 100)), ("sf0.01", (2000, 10, 4, 100)), ("sf0.001", (7, 4, 5, 60))])
def test_collocations_equal_a_plain_count(spark, folder, settings):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    got = {tuple(r) for r in collocations(docs, *settings).collect()}
    assert got and got == plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], *settings)


def test_collocations_of_odd_texts(spark):
    # Made-up texts: null, empty, marks alone, tabs, capitals, letters that only look like spaces, a very long text.
    texts = [None, "", " ", "..,", "\tNew  York,new york\nNEW\tYORK", "new york.", "a b a b", "new york " * 20000]
    docs = spark.createDataFrame([(t, lang, "?") for t in texts for lang in (None, "en", "en")], "text string, lang string, phrase string")
    got = {tuple(r) for r in collocations(docs, 10, 5, 3).collect()}
    assert got == plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], 10, 5, 3, 100)
    assert collocations(docs.limit(0)).count() == 0


def test_frequent_keys_survive():
    pick = np.random.default_rng(3)
    keys = np.concatenate([pick.integers(0, 1 << 32, 60000, np.uint32), np.repeat(pick.integers(0, 99, 40, np.uint32), 50)])
    pick.shuffle(keys)
    summary = FrequentKeys(len(keys) // 50 + 1, 50)
    for part in np.array_split(keys, 333):
        summary.add(*np.unique(part, return_counts=True))
    true = {int(k) for k, n in zip(*np.unique(keys, return_counts=True)) if n >= 50}
    found = set(summary.frequent().tolist())
    assert true <= found and len(summary.keys) <= 2 * summary.capacity and summary.taken > 0


def test_languages_of_held_out_documents(spark, sf001):
    rows = jobs.identify_languages(spark, sf001).collect()
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(lang) and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r["held_out"] and lang[r["doc_id"]]]
    for name in {"en", "de", "fr", "es"}:
        own = [r["lang_pred"] == name for r in held if lang[r["doc_id"]] == name]
        assert sum(own) >= 0.97 * len(own)


def test_language_vectors_are_bound_and_bundled(spark):
    # Made-up texts with repeated rows, no letters, nulls, other scripts and a very long text.
    texts = ["the cat the cat", "der hund und", None, "", "12 !?", "мир и война", "x" * 300_000, "der hund und"]
    one_by_one = np.concatenate([text_vectors([t]) for t in texts])
    assert np.allclose(text_vectors(texts), one_by_one)
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    taught = spark.createDataFrame([("the cat", "en"), ("der hund", "de"), ("война", "ru"), ("...", "zz"), ("la", None)], "text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict_languages(docs, learn_languages(taught)).collect()}
    assert [got[i][0] for i in (0, 1, 5, 7)] == ["en", "de", "ru", "de"] and got[1] == got[7] and 0.5 < got[1][1] <= 1
    assert [got[i] for i in (2, 3, 4)] == [("und", 0.0)] * 3
    assert {r["lang_pred"] for r in predict_languages(docs, learn_languages(taught.limit(0))).collect()} == {"und"}


def test_trie_of_long_and_repeated_conversations(spark):
    # Made-up turns: one conversation of 3000 turns, copied; two that part after a turn; ties, nulls, one without turns.
    long = [(c, i, "user", f"t{i}") for c in (1, 2) for i in range(3000)]
    rows = [*long, (3, 0, "user", "t0"), (3, 1, "user", "é"), (4, None, None, None), (4, None, None, None), (None, 0, "user", "t0")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("depth", F.lit("?"))
    trie = prefix_trie(turns, spark.createDataFrame([(1,), (9,)], "conv_id long"))
    nodes = {(r["depth"], r["conv_id"]): r for r in trie.nodes.collect()}
    assert len(nodes) == 1 + 3000 + 1 + 2
    root, shared, split = nodes[0, 1], nodes[1, 1], nodes[2, 3]
    assert (root["n_convs"], root["n_children"], root["n_leaves"], root["parent"]) == (6, 2, 3, None)
    whole = sum(len(f"t{i}") for i in range(1, 3000))
    assert (shared["n_convs"], shared["n_children"], shared["n_leaves"], shared["saved_bytes"]) == (4, 2, 2, 3 * 2 + whole)
    assert (split["parent_conv_id"], split["saved_bytes"], nodes[3000, 1]["parent_conv_id"]) == (1, 0, 1)
    assert nodes[2, 4]["n_children"] == 0 and nodes[1, 4]["n_children"] == 1
    ends = {bytes(r["node"]): r["ids_sha256"] for r in id_list_digests(trie.ends).collect()}
    digest = spark.range(1).select(F.sha2(F.lit("1,2"), 256), F.sha2(F.lit("9"), 256)).first()
    assert ends[bytes(nodes[3000, 1]["node"])] == digest[0] and ends[ROOT] == digest[1]
    assert prefix_trie(turns.limit(0)).nodes.count() == 0
