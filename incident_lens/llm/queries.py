"""Jobs ``(spark, folder) -> DataFrame`` that apply the text and vector operators to whole tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (byte_bpe, exact_dedup, language_id, line_templates, near_text, near_vectors, packing, periodic_runs,
               repeated_passages, sharding, skew, storage, token_files, vector_codes)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents with equal texts and the one of each group that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens; the ids appear as a checksum."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as entropy-coded token files and read them back; the ids appear as a checksum."""
    path = storage.new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary and decode them again; ids and bytes appear as digests."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks, digests=True)


def without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that are near copies of each other; one of each group is kept."""
    return near_text.near_duplicates(read_table(spark, folder, "documents"))


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    profiles = language_id.learn_profiles(docs.filter(_fold(3) != 1))
    return language_id.identify(docs, profiles).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link the vectors of each label that point almost the same way and group them."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut from every document the passages of 50 bytes or more that an earlier document holds; what stays appears as a digest."""
    found = repeated_passages.repeated_passages(read_table(spark, folder, "documents"), length=50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all vectors to four bytes each, with the error of each and of all vectors of its label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"), parts=4, entries=256, rounds=4)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    label = F.col("others.label")
    codes = storage.saved(codes.select("vec_id", code.alias("code"), "error", label.isNull().alias("unlabelled"), F.coalesce(label, F.lit(0)).alias("label")), "codes")
    keys = ["unlabelled", "label"]
    labels = storage.saved(codes.groupBy(*keys).agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")), "labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return skew.join_groups(codes, labels, keys, F.col("n")).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.element_at(F.sort_array(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), *[r[c].alias(c) for c in ("start", "period", "length")]))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    found = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
                        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
                        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
