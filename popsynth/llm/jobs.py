"""Runnable jobs of the text operators on the ``documents`` table of a folder.

Each takes a session and the folder, reads whole tables and whole texts, and
returns a DataFrame.  Tokenizer files lie in the folder that the environment
variable TOKENIZER_DIR names, on every machine.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsynth.llm import (
    chat, language, packing, pieces, quality, scoring, sharding, simhash, token_files)
from popsynth.session import materialize, shared_dir

SHARDS = 24


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def hash_fold(column: str, folds: int):
    """The fold of a row: the CRC-32 of the column as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report lengths and digests of ids and text."""
    coded = pieces.encode_texts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_languages(docs, hash_fold("doc_id", 4) != 2)
    found = language.identify_languages(docs, model, keep=["doc_id"])
    return found.select("row.doc_id", (hash_fold("row.doc_id", 4) == 2).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens as sequences of power-of-two length, up to 4096, read from buckets by length."""
    path = f"{shared_dir(spark)}/popsynth-sequences/{uuid.uuid4().hex}"
    packing.write_length_buckets(packing.pack_documents(
        table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2), path)
    return packing.read_length_buckets(spark, path).select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, of 24 with near-equal bytes, and its place there."""
    path = f"{shared_dir(spark)}/popsynth-shards/{uuid.uuid4().hex}"
    records = materialize(sharding.sized_records(table(spark, data_dir, "documents")), "records")
    sharding.save_map(spark, path, sharding.first_map(sharding.slot_bytes(records), SHARDS), version=1)
    placed = sharding.place(records, sharding.load_map(spark, path, 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("bigint").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it is kept."""
    judged = quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document, learned from nine tenths of them."""
    scored = scoring.score_texts(table(spark, data_dir, "documents"), hash_fold("doc_id", 10) != 0)
    return scored.select("doc_id", (hash_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its speakers sees it, with the spans to learn."""
    return chat.render_perspectives(table(spark, data_dir, "conversations"))


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens to token files; report places and checksums as read back."""
    path = f"{shared_dir(spark)}/popsynth-tokens/{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, data_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
