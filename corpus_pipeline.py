"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the session, the documents so far and the folder of the other
tables, and returns the documents that go on; the last one returns where each
document lies in the token files. ``run`` applies all of them, with every
stage's result written to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.columns import free_name
from crashlens.llm.components import staged
from crashlens.llm.decontamination import find_overlaps
from crashlens.llm.jobs import GOOD_QUALITY, table
from crashlens.llm.mixing import deal_out, mix_sources, plan_mix
from crashlens.llm.near_copies import near_copy_groups
from crashlens.llm.quality import fit_quality, rate_quality
from crashlens.llm.tokens import read_tokens, write_tokens
from crashlens.session import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = free_name(docs.columns, "quality_score")
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    return rate_quality(docs, model, score).where(F.col(score) >= GOOD_QUALITY).drop(score)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id; null ids come last.

    Rows are told apart by id and text together, as ids may be missing or repeated.
    """
    key = free_name(docs.columns, "row_key")
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    heads = near_copy_groups(rows, key).join(rows.select(key, "doc_id").hint("merge"), key).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("head")).select(f"head.{key}")
    return rows.join(heads.hint("merge"), key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    overlap = free_name(docs.columns, "overlap")
    found = find_overlaps(docs, table(spark, data_dir, "benchmark"), overlap)
    return found.where(F.size(f"{overlap}.spans") == 0).drop(overlap)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed to their weights; a document may come more than once."""
    mix = free_name(docs.columns, "mix")
    return deal_out(mix_sources(docs, plan_mix(docs), result=mix), mix=mix)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents, and each one's place in them."""
    folder = fresh_dir(spark, "tokens")
    write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, folder, with_ids=False)


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
