"""Formats that are written and read back: chat texts, token files, web archives; and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import time
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from martcraft.llm import jobs
from martcraft.llm.binary_files import read_files
from martcraft.llm.elias_fano import EliasFano, encode
from martcraft.llm.scratch import Scratch
from martcraft.llm.token_files import read_token_files, token_ids, write_token_files
from martcraft.llm.warc import Archive, read_archives, write_archives


def test_conversations_are_read_back(spark, odd_dir):
    # Made-up turns with control strings in them, repeated roles, nulls and ties.
    turns = [(-1, 0, "user", "\\### <|end|>\n <|turn|> ok"), (-1, 1, "assistant", "a\\"), (-1, 2, "assistant", "<"),
             (-1, 3, "user", None), (-1, 3, "user", "<\\|part|>"), (-1, None, None, "|x"), (None, 1, "assi<|text|>", "𝒳"),
             (-2, 1, "assistant", ""), (-1, 2, "assistant", "<")]
    own = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    table = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    both = own.unionByName(table.select(*[F.col(c).cast(own.schema[c].dataType) for c in own.columns]))
    rows = {}
    for r in both.collect():
        rows.setdefault(r["conv_id"], []).append(
            (r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    got = {r["conv_id"]: r for r in jobs.conversation_digests(both.withColumn("turns", F.lit("?"))).collect()}
    assert got.keys() == rows.keys()
    for conv, said in rows.items():
        said.sort(key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in said)
        learned = "".join(text for *_, role, text in said if role == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["loss_chars"]) == (len(said), len(learned))
        assert r["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert jobs.conversation_digests(own.limit(0)).count() == 0


def test_time_for_long_conversations_is_in_proportion(spark):
    # Made-up turns, with a byte order mark at the beginning of some.
    def seconds(n):
        turns = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(
            F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.when(
                F.col("id") % 7 == 0, "\ufeff").otherwise("é"), F.repeat(F.lit("word "), 20)).alias("text"))
        start = time.perf_counter()
        r = jobs.conversation_digests(turns).first()
        learned = "".join(("\ufeff" if i % 7 == 0 else "é") + "word " * 20 for i in range(n) if i % 3)
        assert (r["n_turns"], r["loss_sha256"]) == (n, hashlib.sha256(learned.encode()).hexdigest())
        return time.perf_counter() - start

    seconds(2_000)
    assert seconds(40_000) < 8 * seconds(10_000) + 2


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], [5, 5, 9, 1000], [0, 1 << 40], list(range(0, 60000, 7))])
def test_elias_fano(values):
    data = b"xyz" + encode(np.array(values, np.int64)) + b"rest"
    code = EliasFano(data, 3)
    assert code.decode().tolist() == values and data[code.end:] == b"rest"
    for i in range(0, len(values), max(1, len(values) // 97)):
        assert code[i] == values[i]
    with pytest.raises(IndexError):
        code[len(values)]


def test_elias_fano_is_small():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    assert len(encode(values)) < 10_000 * (2 + np.log2(values[-1] / 10_000)) / 8 * 1.05


def test_token_files_hold_all_documents_in_order(spark, odd_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(docs.limit(2)).unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    folder = Scratch(spark, "test-tokens").path("ids")
    write_token_files(docs, path, folder, file_ids=50_000)
    got = read_token_files(spark, folder).orderBy("start").collect()
    ids = [r["doc_id"] for r in got]
    assert ids == sorted(ids, key=lambda d: -1 if d is None else d)
    assert [r["start"] for r in got] == np.cumsum([0, *[r["n_tokens"] for r in got]])[:-1].tolist()

    def crc(text):
        return zlib.crc32(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())

    assert sorted((r["doc_id"] or -1, zlib.crc32(r["ids"])) for r in got) == sorted(
        (r["doc_id"] or -1, crc(r["text"])) for r in docs.collect())
    one = bytes(read_files(spark, folder).first()["content"])
    known = {(r["doc_id"], bytes(r["ids"])) for r in got}
    for place in (0, 1, 5):
        name, found = token_ids(one, place)
        assert (name, found.astype("<u4").tobytes()) in known
    with pytest.raises(IndexError):
        token_ids(one, 1 << 30)
    empty = Scratch(spark, "test-tokens").path("none")
    write_token_files(docs.limit(0), path, empty)
    assert read_token_files(spark, empty).count() == 0


def test_archives_hold_all_pages(spark, odd_dir):
    # Made-up pages: copies, nulls, empty payloads, and an address with a line break.
    more = spark.createDataFrame([(-1, "u", "same"), (-2, None, "same"), (-3, "a\r\nb c", None), (-4, "u", ""), (-5, "u", "é\r\n\r\n"),
                                  (None, "u", "same"), (-1, "u", "same")], "page_id long, url string, html string")
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url", "html").unionByName(more)
    folder = Scratch(spark, "test-warc").path("warc")
    write_archives(pages, folder)
    got = read_archives(spark, folder).collect()
    rows = pages.collect()
    largest = {}
    for r in rows:
        if r["page_id"] is not None:
            largest[r["html"] or ""] = max(largest.get(r["html"] or "", r["page_id"]), r["page_id"])
    want = []
    for r in rows:
        body = (r["html"] or "").encode()
        top = largest.get(r["html"] or "")
        refers = top if r["page_id"] is not None and r["page_id"] < top else None
        want.append((str(r["page_id"]), len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "response" if refers is None else "revisit", str(refers), (r["html"] or "") if refers is None else None))
    assert sorted(map(str, want)) == sorted(str((
        str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], str(r["refers_to"]), r["html"])) for r in got)

    content = next(f["content"] for f in read_files(spark, folder).collect())
    archive = Archive(bytes(content))
    name = next(archive.records())[0]["WARC-Record-ID"][len("<urn:page:"):-1]
    assert archive.record(name)[0]["WARC-Record-ID"] == f"<urn:page:{name}>"
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n") and plain.endswith(b"\r\n\r\n")
    write_archives(pages.limit(0), f"{folder}-empty")
    assert read_archives(spark, f"{folder}-empty").count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, odd_dir):
    from tokenizers import Tokenizer

    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    scratch, now = Scratch(spark, "test-pipeline"), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = scratch.save(stage(spark, now, odd_dir), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= now.count(), name
        assert kept.exceptAll(now).count() or now.exceptAll(kept).count(), name
        now = kept
    packed = corpus_pipeline.run(spark, odd_dir).collect()
    kept = {r["doc_id"]: r["text"] or "" for r in now.collect()}
    assert {r["doc_id"] for r in packed} == kept.keys()

    # A sequence is read back to its documents: the end id, 0, closes each.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = {r["doc_id"] for r in packed if r["piece"] == 0} - {r["doc_id"] for r in packed if r["piece"] > 0}
    sequence = max({r["sequence_id"] for r in packed if r["doc_id"] in whole})
    pieces = sorted((r for r in packed if r["sequence_id"] == sequence), key=lambda r: r["offset"])
    ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4")
    assert len(ids) == sum(r["length"] for r in pieces) <= 2048
    for r in pieces:
        if r["doc_id"] in whole:
            own = ids[r["offset"]:r["offset"] + r["length"]].tolist()
            assert own == [*tokenizer.encode(kept[r["doc_id"]], add_special_tokens=False).ids, 0]
