"""Corpus operators against plain versions, on the odd tables and on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from martcraft.llm import jobs
from martcraft.llm.components import components
from martcraft.llm.decontaminate import benchmark_hits, drop_contaminated
from martcraft.llm.licenses import KNOWN_TEXTS, license_scan
from martcraft.llm.near import drop_near_duplicates, matched_prefix, near_duplicates
from martcraft.llm.packing import _Lengths, _reduce, pack, pack_lengths
from martcraft.llm.quality import binomial_tail, certified_cutoffs, text_measures
from martcraft.llm.repeats import drop_repeated_passages, runs, sentences
from martcraft.llm.scratch import Scratch
from martcraft.llm.tokens import WordTokenizer
from martcraft.llm.toxicity import Lexicon, drop_toxic, fold, learn_lexicon, phrases_around, toxicity_scores
from martcraft.llm.words import split_words

# Made-up texts: prose, white space of all kinds, signs, other scripts, special token strings, null and empty.
ODD_TEXTS = [None, "", " ", "one", "  two  words ", "a\n\nb\t c d  e", "It's 12,5% — naïve! 你好 мир", "x" * 3000,
             "<|endoftext|> and <|startoftext|>", "nul\0 inside\x1c here", "ends in space ", "a \n b", "same same same same"]


def documents(spark, texts, **columns):
    extra = "".join(f", {name} string" for name in columns)
    rows = [(i, t, *[v[i] for v in columns.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string{extra}")


def text_of(folder, spark):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_tokenizer_equals_whole_texts(spark, odd_dir, name):
    import pyarrow as pa

    texts = [*ODD_TEXTS, *list(text_of(odd_dir, spark).values())[:300]]
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for part in (texts, [t for t in texts if t and re.search(r"^\S+( \S+)*$", t)]):
        ids, offsets = tokenizer.encode(pa.array(part, pa.string()))
        for text, a, b in zip(part, offsets[:-1], offsets[1:]):
            assert ids[a:b].tolist() == tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_tokenizer_cuts_only_where_tokens_begin(name):
    import random

    import pyarrow as pa

    # Made-up fragments whose borders decide where a token begins.
    bits = [" ", "  ", "\n", "\n\n", "\t", "a", "Word", "it's", "'S", "12", "é", "É", "ß", "×", "\u0301", "\u2003", "<|endoftext|>",
            "|>", ".", ",", "$$$", "(", "日本", "Σ", "\r", "x1y", "İ", "²", "_", "-", "😀"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(bits, k=pick.randint(0, 25))) for _ in range(3000)]
    letters = [c for c in map(chr, range(256)) if c.isalpha()]
    texts += [" ".join("".join(pick.choices(letters, k=pick.randint(1, 8))) for _ in range(20)) for _ in range(500)]
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for part in (texts, [*texts[:200], "a\0 b c"]):
        ids, offsets = tokenizer.encode(pa.array(part, pa.string()))
        for text, a, b in zip(part, offsets[:-1], offsets[1:]):
            assert ids[a:b].tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packing_returns_every_token_once(spark, odd_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = jobs.pack_documents(spark, odd_dir).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], {})[r["piece"]] = r
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [0, *itertools.accumulate(p[1] for p in places)][:-1]
        assert sum(p[1] for p in places) <= 2048
    for doc, text in text_of(odd_dir, spark).items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k, at in enumerate(range(0, len(ids), 2048)):
            r = pieces[doc][k]
            part = ids[at:at + 2048]
            assert (r["start"], r["length"], r["ids_crc32"]) == (at, len(part), zlib.crc32(part.tobytes()))
        assert len(pieces[doc]) == -(-len(ids) // 2048)
    assert len(sequences) <= 1.01 * sum(r["length"] for r in rows) / 2048 + 1


def test_packing_sends_only_lengths_through_its_groups(spark):
    pieces = spark.range(40).selectExpr("id % 7 as doc_id", "id % 9 * 200 + 1 as length", "repeat('x', 9) as ids")
    packed = pack(pieces, group_pieces=10)
    grouped = packed._jdf.queryExecution().optimizedPlan().toString().split("FlatMapGroupsInArrow")[1]
    assert "ids#" not in grouped.split("Project")[1]
    rows = packed.collect()
    assert sorted((r["doc_id"], r["length"], r["ids"]) for r in rows) == sorted(map(tuple, pieces.collect()))
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 40


def test_dominance_reduction_keeps_the_optimum():
    rng = np.random.default_rng(5)

    def fewest(items, capacity):
        best = len(items)

        def place(i, rooms):
            nonlocal best
            if len(rooms) >= best:
                return
            if i == len(items):
                best = len(rooms)
                return
            for r in range(len(rooms)):
                if rooms[r] >= items[i]:
                    place(i + 1, [*rooms[:r], rooms[r] - items[i], *rooms[r + 1:]])
            place(i + 1, [*rooms, capacity - items[i]])

        place(0, [])
        return best

    for _ in range(60):
        items = sorted(rng.integers(8, 41, 9).tolist(), reverse=True)
        found = pack_lengths(items, 40)
        assert sorted(i for s in found for i in s) == list(range(9))
        assert all(sum(items[i] for i in s) <= 40 for s in found)
        assert len(found) <= fewest(items, 40) + 1
        left = _Lengths(40)
        for i, n in enumerate(items):
            left.add(n, i)
        fixed = _reduce(left, 40)
        rest = [items[i] for same in reversed(left.items) for i in same]
        assert len(fixed) + fewest(rest, 40) == fewest(items, 40)
    assert pack_lengths([], 40) == []


def test_benchmark_hits_equal_plain_search(spark, odd_dir):
    items = {r["item_id"]: words_of(r["text"]) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()}
    windows = {}
    for item, words in items.items():
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item))
    got = {r["doc_id"]: r for r in jobs.benchmark_overlap(spark, odd_dir).collect()}
    sizes = {len(w) for w in windows}
    for doc, text in text_of(odd_dir, spark).items():
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if names := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        r = got[doc]
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (len(words), len(hit), len(found))
        assert r["items_sha256"] == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_benchmark_blocks_short_items_and_odd_rows(spark):
    docs = documents(spark, [None, "", "A b, c d", "b c", "z"], items=list("vwxyz"), marks=list("vwxyz"))
    bench = spark.createDataFrame([(1, "b C"), (2, None), (3, "..."), (None, "d"), (1, "b C")], "item_id long, text string")
    for block_bytes in (1, 1 << 20):
        got = {r["doc_id"]: (r["hits"], r["items"]) for r in benchmark_hits(docs, bench, block_bytes=block_bytes).collect()}
        assert got == {0: ([], []), 1: ([], []), 2: ([1, 2, 3], ["", "1"]), 3: ([0, 1], ["1"]), 4: ([], [])}
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, bench).collect()) == [0, 1, 4]
    assert benchmark_hits(docs.limit(0), bench).count() == 0
    assert benchmark_hits(docs, bench.limit(0)).filter("size(hits) > 0").count() == 0


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = {w for w in windows if windows.count(w) > 1} if len(windows) < 400 else {
        w for w, g in itertools.groupby(sorted(windows)) if len(list(g)) > 1}
    covered = {i + k for i, w in enumerate(windows) if w in many for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_text_measures_equal_plain_counts(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    more = documents(spark, [*ODD_TEXTS, "a b c a b c", "a a a a", "a b c", "𝒳 y\n𝒳 y\n \n \n$ y"]).withColumn("doc_id", -1 - F.col("doc_id"))
    both = docs.union(more)
    want = {r["doc_id"]: plain_measures(r["text"]) for r in both.collect()}
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
           for r in text_measures(both).collect()}
    assert got == want


def test_binomial_tail(spark):
    cases = [(0, 10), (3, 50), (20, 1000), (900, 100_000)]
    got = [r["p"] for r in spark.createDataFrame(cases, "k long, n long").select(
        binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect()]
    for (k, n), p in zip(cases, got):
        terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01)
                 + (n - i) * math.log(0.99) for i in range(k + 1)]
        assert p == pytest.approx(sum(math.exp(t) for t in terms), rel=1e-6)


def test_certified_cutoffs_spare_good_texts(spark):
    # Made-up measures: one text in two hundred has symbols everywhere, and only one language has labels enough.
    rows = [(i, "en" if i % 50 else None, 100, 500, 60 if i % 200 == 7 else 1, 10, 0, 0) for i in range(5000)]
    measures = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
                                           "n_lines long, n_dup_lines long, n_repeat_words long")
    labels = measures.select("doc_id", F.lit(1).alias("quality"))
    found = {(r["lang"], r["rule"]): r["cutoff"] for r in certified_cutoffs(measures, labels).collect()}
    assert found[("en", "symbols_per_word")] == 0.02 and found[("en", "word_length")] == 7.0
    assert not any(lang is None for lang, _ in found)
    assert certified_cutoffs(measures, labels.limit(0)).count() == 0


def test_few_labels_certify_cutoffs(spark):
    # Made-up measures: two languages with 300 labels each, one of them with long words because it has no spaces.
    rows = [(i, "zh" if i % 2 else "es", 100, 3000 if i % 2 else 500, 1, 10, 0, 0) for i in range(600)]
    measures = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
                                           "n_lines long, n_dup_lines long, n_repeat_words long")
    found = {(r["lang"], r["rule"]): r["cutoff"] for r in certified_cutoffs(
        measures, measures.select("doc_id", F.lit(1).alias("quality"))).collect()}
    shared = {"symbols_per_word": 0.02, "repeated_lines": 0.05, "repeated_words": 0.02}
    assert found == {("es", "word_length"): 7.0, **{(lang, r): c for lang in ("es", "zh") for r, c in shared.items()}}


def test_quality_verdicts_follow_the_base_rules(spark, odd_dir):
    rows = jobs.judge_quality(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def shingle_set(text, size=5):
    words = split_words(text)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_classes(texts):
    sets = {doc: shingle_set(t) for doc, t in texts.items()}
    root, links = {d: d for d in texts}, dict.fromkeys(texts, 0)

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    docs = [d for d in sorted(texts) if sets[d]]
    for i, a in enumerate(docs):
        for b in docs[:i]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) >= 0.8 * max(len(x), len(y)):
                shared = len(x & y)
                if shared >= 0.8 * (len(x) + len(y) - shared) - 1e-9:
                    links[a] += 1
                    links[b] += 1
                    lo, hi = sorted((top(a), top(b)))
                    root[hi] = lo
    return {d: (top(d), links[d]) for d in texts}


def test_near_duplicates_equal_all_pairs(spark, sf001):
    want = plain_classes(text_of(sf001, spark))
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jobs.join_near_duplicates(spark, sf001).collect()}
    assert got.keys() == want.keys()
    wrong = [d for d in want if got[d] != want[d]]
    assert len(wrong) <= 2, [(d, got[d], want[d]) for d in wrong[:5]]


def test_near_duplicates_of_large_groups_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("martcraft.llm.near.BLOCK_TEXTS", 7)
    # Made-up texts: forty that differ in one word of sixty from the first, copies, and rows without words.
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join([*base[:k], *([f"new{k}"] if k else []), *base[k + (k > 0):]]) for k in range(40)]
    texts += [texts[0].upper(), texts[3], None, "", "...", "short text", "Short, text!"]
    docs = documents(spark, texts, key=["k"] * len(texts), root=["r"] * len(texts))
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect()}
    assert got == plain_classes(dict(enumerate(texts)))
    kept = drop_near_duplicates(docs.unionByName(docs.filter("doc_id = 45"))
                                .unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.filter("doc_id != 0 or doc_id is null").collect()) == [-1, 42, 43, 44, 45]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_two_texts_under_one_id(spark):
    # Made-up texts: document 1 has two rows with different texts, and each text has a near copy.
    base = [[f"{side}{i}" for i in range(60)] for side in "ab"]
    near = [" ".join([*words[:-1], "changed"]) for words in base]
    rows = [(1, " ".join(base[0])), (1, " ".join(base[1])), (2, near[0]), (3, near[1]), (1, " ".join(base[0]))]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string").repartition(3)
        got = sorted(tuple(r) for r in near_duplicates(docs).collect())
        assert got == [(1, 1, 1), (1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 1)]
        assert sorted(tuple(r) for r in drop_near_duplicates(docs).collect()) == sorted(set(rows[:2]))


def test_matched_prefix_is_as_long_as_the_recall_allows():
    for recall in (0.9, 0.99, 0.999):
        k = matched_prefix(0.8, recall)
        assert 1 - (1 - 0.8 ** k) ** 16 >= recall > 1 - (1 - 0.8 ** (k + 1)) ** 16


def test_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 200), (200, 100), (7, 7)]
    got = {r["node"]: r["root"] for r in components(
        spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 200: 100}


def test_runs_cover_every_long_passage():
    rng = np.random.default_rng(3)

    def found(*texts):
        first, last = runs(np.cumsum([0, *itertools.chain(*texts)]), np.cumsum([len(t) for t in texts]))
        return list(zip(first.tolist(), last.tolist()))

    for _ in range(200):
        counts = rng.integers(1, 26, 30).tolist()
        want = set()
        for i in range(30):
            onward = next((k for k in range(i + 1, 30) if sum(counts[i:k + 1]) >= 25), None)
            upward = next((k for k in range(i - 1, -1, -1) if sum(counts[k:i + 1]) >= 25), None)
            want |= {(i, onward)} if onward is not None else set()
            want |= {(upward, i)} if upward is not None else set()
        assert found(counts) == sorted(want)
        assert found([30], [], counts, [9, 9]) == [(i + 1, j + 1) for i, j in sorted(want)]
        a = int(rng.integers(0, 20))
        b = next((k for k in range(a + 1, 30) if sum(counts[a:k + 1]) >= 50), None)
        if b is not None:
            inside = [r for r in found(counts) if r[0] >= a and r[1] <= b]
            assert {k for r in inside for k in range(r[0], r[1] + 1)} == set(range(a, b + 1))
    assert found([]) == [] and found([40]) == [] and found([5, 5]) == []


def test_repeated_passages_equal_a_plain_comparison_of_words(spark, sf001):
    texts = {d: t or "" for d, t in text_of(sf001, spark).items()}
    parts = {d: sentences(t) for d, t in texts.items()}
    seen, gone = {}, {d: set() for d in texts}
    for doc in sorted(texts):
        words, sizes = texts[doc].split(), [n for *_, n in parts[doc]]
        at = [0, *itertools.accumulate(sizes)]
        first, last = runs(np.array(at), np.array([len(sizes)]))
        for i, j in zip(first.tolist(), last.tolist()):
            owner, end = seen.setdefault(tuple(words[at[i]:at[j + 1]]), (doc, j))
            if owner != doc or i > end:
                gone[doc] |= set(range(i, j + 1))
    for r in jobs.shorten_repeats(spark, sf001).collect():
        doc = r["doc_id"]
        left = r["text"].split() if r["text"] else []
        covered = sum(parts[doc][k][2] for k in gone[doc])
        # A sentence that would lose fewer than six words stays whole.
        assert len(texts[doc].split()) - covered <= len(left) <= len(texts[doc].split()) - covered + 5 * r["n_sentences"]
        assert (len(left) == len(texts[doc].split())) == (r["n_removed"] == 0)
        if not gone[doc]:
            assert r["text"] == texts[doc] or not r["text"]


def test_repeated_passages_stay_in_one_document(spark):
    # Made-up sentences; the passage has over fifty words.
    passage = " ".join(f"This is sentence {k} of a passage that many documents share." for k in range(6))
    own = [" ".join(f"Document {d} says {k} in its own words here." for k in range(9)) for d in range(4)]
    texts = [f"{own[0]} {passage}", f"{own[1]}\n{passage}\n{own[2]}", passage, own[3], None, "", f"{own[3]} x."]
    docs = documents(spark, texts, n_removed=["?"] * 7, span=["s"] * 7)
    got = {r["doc_id"]: r for r in drop_repeated_passages(docs).collect()}
    assert [got[k]["text"] for k in (0, 2, 3, 4, 5)] == [texts[0], "", own[3], None, ""]
    assert got[1]["text"].split() == f"{own[1]} {own[2]}".split() and got[1]["n_removed"] == 6
    assert got[6]["text"] == "x." and got[3]["span"] == "s"
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passages_of_two_texts_under_one_id(spark):
    # Made-up texts: of the two rows of document 2 only one repeats a passage of document 1.
    passage = " ".join(f"word{i}" for i in range(70)) + "."
    own = " ".join(f"other{i}" for i in range(120)) + "."
    rows = [(1, passage), (2, f"{passage} {own}"), (2, own[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["text"]) for r in drop_repeated_passages(docs).collect()}
    assert got == {(1, passage), (2, own), (2, own[::-1])}


def test_repeated_passages_may_begin_inside_a_sentence(spark):
    # Made-up words without punctuation: a passage of eighty words, and one word said sixty times.
    rng = np.random.default_rng(5)
    own = [[f"own{d}x{k}" for k in range(90)] for d in range(8)]
    passage = [f"w{k}" for k in rng.integers(0, 400, 80)]
    closed = [w + "." * (k % 13 == 7) for k, w in enumerate(passage)]
    texts = []
    for d, shared in enumerate([passage, passage, passage, closed, closed, closed, ["hum"] * 60, ["hum"] * 60]):
        at = 20 + 7 * d
        texts.append(" ".join([*own[d][:at], *shared, *own[d][at:]]))
    got = {r["doc_id"]: r for r in drop_repeated_passages(documents(spark, texts)).collect()}
    assert all(got[d]["text"] == texts[d] and got[d]["n_removed"] == 0 for d in (0, 3, 6))
    for d in (1, 2, 4, 5, 7):
        left = got[d]["text"].split()
        assert [w for w in left if w.startswith("own")] == own[d]
        assert len(left) - 90 <= 24 and 0 < got[d]["n_removed"] <= got[d]["n_sentences"]


def test_sentences_keep_every_word():
    text = "One. Two three!  Four\n\n" + "long " * 60 + "end. Last"
    parts = sentences(text)
    assert [w for a, b, _ in parts for w in text[a:b].split()] == text.split()
    assert max(n for *_, n in parts) <= 25 and sentences("") == sentences(" \n ") == []


def test_folding_undoes_disguises():
    assert fold("Trаsh, 1D10T s7up1d @pple 2024 3rd")[1:-1].split() == ["trash", "idiot", "stupid", "apple", "2024", "erd"]
    assert fold(None).strip() == ""


def test_lexicon_takes_the_longest_term():
    lexicon = Lexicon({" bad": 2.0, " badge": 0.0, " worse ": 3.0})
    assert sum(lexicon.hits(fold("bad, badly badger worse worsen")).values()) == 7.0


def test_toxicity_is_learned_from_labels(spark):
    # Made-up insults in made-up texts.
    texts = [f"some plain words number {i} and {'a zorgling here' if i % 4 == 0 else 'nothing else'}" for i in range(200)]
    docs = documents(spark, [*texts, None, "", "a zorgl1ng there"], score=["s"] * 203)
    labels = docs.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    lexicon = learn_lexicon(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, lexicon).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert scores[202] > 0.5 > scores[200] and scores[201] == scores[200]
    assert drop_toxic(docs, lexicon).count() == 152
    assert learn_lexicon(docs, labels.filter("toxic = 0")).weights == {}
    assert toxicity_scores(docs.limit(0), Lexicon({})).count() == 0


def test_exception_phrases_are_learned(spark):
    # Made-up texts: a made-up insult that is harmless after one other word.
    texts = [f"some words {i} " + ("you zorgling there" if i % 2 == 0 else "blue zorgling" if i % 40 == 1 else "nothing")
             for i in range(400)]
    docs = documents(spark, texts)
    lexicon = learn_lexicon(docs, docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic")))
    assert lexicon.weights[" zorgling "] > 2.5 and lexicon.weights[" blue zorgling "] == 0
    assert lexicon.hits(fold("Blue zorgling!")).keys() <= {-1}
    assert phrases_around(fold("a b zorgling"), lexicon) == {" b zorgling ", " a b zorgling "}


def test_toxicity_of_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [(r["score"], labels[r["doc_id"]], r["predicted"]) for r in jobs.score_toxicity(spark, folder).collect()
            if r["held_out"] and labels.get(r["doc_id"]) is not None]
    toxic, clean = ([h for h in held if h[1] == label] for label in (1, 0))
    above = np.mean([(t[0] > c[0]) + (t[0] == c[0]) / 2 for t in toxic for c in clean])
    recall, alarms = (np.mean([h[2] for h in side]) for side in (toxic, clean))
    assert above >= 0.95 and recall >= 0.9 and alarms <= 0.01, (above, recall, alarms)


def test_license_texts_and_notices(spark):
    mit = KNOWN_TEXTS[0][1]
    texts = [mit, "Copyright (c) 2020 Someone\n" + mit.upper().replace("\n", "  \n"), "Words.\nReleased under the MIT Licence!\nx",
             mit + " But not for you.", None, "", "licensed under cc-by-nc 4.0\nLicensed under the Apache License, version 2.0"]
    got = {r["doc_id"]: (r["license"], r["notices"]) for r in license_scan(
        documents(spark, texts, license=["l"] * 7, digest=["d"] * 7)).collect()}
    assert got[0][0] == got[1][0] == "MIT"
    assert got[2] == (None, ["MIT"]) and got[3][0] is None and got[4] == got[5] == (None, [])
    assert got[6] == (None, ["Apache-2.0", "CC-BY-NC-4.0"])
    assert license_scan(documents(spark, texts).limit(0)).count() == 0


def test_whole_texts_of_common_licenses(spark):
    folder = "/usr/share/common-licenses"
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only",
             "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    if not os.path.isdir(folder):
        pytest.skip("no folder of common licences")
    texts = [open(f"{folder}/{name}", encoding="utf-8").read() for name in names]
    got = license_scan(documents(spark, [*texts, "Words.\nAll rights reserved.\nMore."])).orderBy("doc_id").collect()
    assert [r["license"] for r in got] == [*names.values(), None]
    assert got[-1]["notices"] == ["LicenseRef-All-Rights-Reserved"]


def test_every_known_license_text_is_recognised(spark):
    got = license_scan(documents(spark, [t for _, t in KNOWN_TEXTS])).orderBy("doc_id").collect()
    assert [r["license"] for r in got] == [name for name, _ in KNOWN_TEXTS]


def test_licenses_are_recognised_at_any_line_width(spark):
    # Made-up copyright holders.
    known = [(name, t) for name, t in KNOWN_TEXTS if len(t) > 300]
    texts = []
    for width in (40, 60, 72, 79, 100, 10_000):
        for _, text in known:
            paragraphs = re.split(r"\n[ \t]*\n", text)
            texts.append("\n\n".join(textwrap.fill(p, width, break_on_hyphens=False, break_long_words=False) for p in paragraphs))
    own = "Copyright (c) 2019-2021 Some Body <some@example.org>\nCopyright 2022 The Others and their\nfriends. All rights reserved."
    texts += [f"{own}\n\n{t}" for t in texts[:len(known)]] + [f"© 2020 Some Body\n{t}" for _, t in known]
    texts += [" ".join(t.split()) for _, t in known]
    got = [r["license"] for r in license_scan(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [name for name, _ in known] * (len(texts) // len(known))
    odd = ["Copyright 2020 Some Body", "# SPDX-License-Identifier: MIT\nimport this", "Copyright 2020 Some Body\n" + "word word\n" * 200_000]
    got = license_scan(documents(spark, odd)).orderBy("doc_id").collect()
    assert [(r["license"], r["notices"]) for r in got] == [(None, []), (None, ["MIT"]), (None, [])]
