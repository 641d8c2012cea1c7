"""Each text operator applied to its whole table, with production settings.

Every function takes a session and the folder of the Parquet tables, and
returns one row for each row of its table with the operator's result in a
compact form.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.clusters import cluster_vectors
from crashlens.llm.columns import crc_bucket
from crashlens.llm.conversations import render_conversations
from crashlens.llm.decontamination import find_overlaps
from crashlens.llm.language_model import score_documents
from crashlens.llm.main_text import extract_main_text, learn_names, learn_weights
from crashlens.llm.mixing import mix_sources, plan_mix, word_count
from crashlens.llm.near_copies import near_copy_groups
from crashlens.llm.nearest import nearest_vectors
from crashlens.llm.quality import fit_quality, rate_quality
from crashlens.llm.resampling import draw_like_target
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.tokens import read_tokens, write_tokens
from crashlens.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a benchmark item's ten-word windows."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_overlaps(docs, table(spark, data_dir, "benchmark"))
    hits = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read them back from the files."""
    folder = fresh_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(table(spark, data_dir, "documents"), folder, tokenizer)
    return read_tokens(spark, folder, with_ids=False)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of each document, by five-word shingles at 75 per cent."""
    return near_copy_groups(table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language model's score of each document, one tenth of them held out."""
    return score_documents(table(spark, data_dir, "documents"))


#: A document with at least this probability counts as good.
GOOD_QUALITY = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, one fifth of them held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    return rate_quality(docs, model, "score").select(
        "doc_id", (crc_bucket("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from each document."""
    docs = table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(sized, plan_mix(docs))
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target",
                        (F.size("mix.shards") * F.col("size")).alias("taken"), F.col("mix.shards").alias("shards"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, data_dir, "pages")
    texts = extract_main_text(pages.select("page_id", "url", "html"), learn_weights(pages), outside=learn_names(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation, rendered as one training text."""
    return render_conversations(table(spark, data_dir, "conversations"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one, among all."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, with the spread and a digest of the cluster's centroid."""
    members, centroids = cluster_vectors(table(spark, data_dir, "embeddings"))
    spread = {row["cluster"]: int(row["inertia"]) for row in members.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    found = spark.createDataFrame(
        [(n, spread.get(n, 0), sum(spread.values()), digest) for n, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


#: Tokens that the context of a training job holds.
CONTEXT_TOKENS = 2048


def token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """The tokens of each document; ``cache`` is a folder of earlier counts, by default a new one."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer, cache or fresh_dir(spark, "token-counts"),
                          drops_spaces=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return draw_like_target(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
