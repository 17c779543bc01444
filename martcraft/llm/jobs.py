"""Corpus jobs that take (spark, folder of source tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.chat import format_conversations, learned_text, read_turns
from martcraft.llm.decontaminate import benchmark_hits
from martcraft.llm.language import learn_languages, predict_languages
from martcraft.llm.licenses import license_scan
from martcraft.llm.near import near_duplicates
from martcraft.llm.packing import pack, token_pieces
from martcraft.llm.phrases import collocations
from martcraft.llm.prefix_trie import id_list_digests, prefix_trie
from martcraft.llm.quality import quality_verdicts
from martcraft.llm.repeats import drop_repeated_passages
from martcraft.llm.scratch import Scratch
from martcraft.llm.token_files import read_token_files, write_token_files
from martcraft.llm.toxicity import Lexicon, learn_lexicon, toxicity_scores
from martcraft.llm.warc import read_archives, write_archives


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Every piece's place in training sequences of 2048 tokens, with a checksum of its ids, and the ids if wanted.

    Ids are little-endian unsigned 32-bit numbers.
    """
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *["ids"] * with_ids))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_documents(table(spark, source_dir, "documents"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    hits = benchmark_hits(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return hits.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                       (F.size("hits") > 0).alias("contaminated"))


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of each document and whether the certified rules keep it."""
    return quality_verdicts(table(spark, source_dir, "documents"), table(spark, source_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def join_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of each document and its number of links."""
    return near_duplicates(table(spark, source_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: checksums of the turns and of the text under the loss mask."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")


def store_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list what the files hold."""
    path = Scratch(spark, "token-files").path("ids")
    write_token_files(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document is or states."""
    return license_scan(table(spark, source_dir, "documents"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives and list what the archives hold."""
    path = Scratch(spark, "archives").path("warc")
    write_archives(table(spark, source_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _fold(folds: int = 5) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def learned_lexicon(spark: SparkSession, source_dir: str, docs: DataFrame) -> Lexicon:
    """The toxicity lexicon learned from four fifths of the labelled documents."""
    return learn_lexicon(docs, table(spark, source_dir, "labels").filter(_fold() != 0))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of each document; held_out marks those that the lexicon never learns from."""
    docs = table(spark, source_dir, "documents")
    return toxicity_scores(docs, learned_lexicon(spark, source_dir, docs)).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shorten_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without passages that an earlier document has."""
    return drop_repeated_passages(table(spark, source_dir, "documents"))


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that conversations share or have, with what sharing it saves and who ends there."""
    trie = prefix_trie(turns, conversations)
    return trie.nodes.join(id_list_digests(trie.ends), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def mine_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    return collocations(table(spark, source_dir, "documents"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; held_out marks the others."""
    docs = table(spark, source_dir, "documents")
    held_out = _fold(3) == 1
    return predict_languages(docs.select("doc_id", "text"), learn_languages(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
