"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns the documents that it keeps, with their columns; the last returns the
packed pieces.  ``run`` applies them all and stores every step's result, so
that a lost executor costs no earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_lens.llm import language_id, line_templates, near_text, packing, quality
from incident_lens.llm.storage import saved
from incident_lens.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language.

    These are null texts, texts without letters and texts less than half as
    near to any language as nearly all documents of known language are.
    Without such documents, every text with letters stays.
    """
    profiles = language_id.learn_profiles(docs)
    if not any(profiles.values()):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, profiles, least=language_id.usual_nearness(docs, profiles) / 2)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that rank among the bad ones, by the labels of the folder's ``labels`` table."""
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    return (quality.score_quality(docs, model).filter(F.col("quality_score") >= quality.CUT_SCORE)
            .select(*docs.columns))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop recurring lines from the texts; every document stays."""
    out = line_templates.drop_recurring_lines(docs)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id, if any has one."""
    # Ids can be null or repeat, so the rows are told apart by a stored number.
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_text.near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first"))
            .select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_identified),
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("MinHash near-dedup", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
    return docs
