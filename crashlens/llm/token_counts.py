"""Count the tokens of documents, encoding each distinct text only once, ever.

Counts are kept in a table under two digests: one of the text, one of the
tokenizer. A run looks its texts up there, encodes the distinct ones that are
missing, and appends them, so copies within a corpus, and documents that stay
from one delivery to the next, cost a digest instead of an encoding.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.files import exists
from crashlens.llm.components import small_batches, staged
from crashlens.llm.tokens import WordEncoder
from crashlens.llm.words import slices

_CACHE = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """A digest of everything that decides a tokenizer's counts: its file and its library's version."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as file:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + file.read()).hexdigest()


def token_counter(path: str, drops_spaces: bool = False) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives the number of tokens of each text, without any special tokens added."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: np.array([len(ids) for ids in pieces.encode(texts.to_pylist(), num_threads=1)])
    if drops_spaces:
        encoder = WordEncoder(path)
        return lambda texts: encoder(texts)[1]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: np.array([len(encoded.ids) for encoded in
                                   tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)])


def normal_text(text: Column, drops_spaces: bool) -> Column:
    """The text as it is digested and encoded: null is empty; runs of white space are one space if they are dropped."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, "[ \\t\\n\\r]+", " ") if drops_spaces else text


def _stored(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """The counts that a cache has for a tokenizer, one row for each text."""
    table = spark.read.schema(_CACHE).parquet(cache) if exists(spark, cache) else spark.createDataFrame([], _CACHE)
    return table.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text",
                 drops_spaces: bool = False) -> DataFrame:
    """The number of bytes and tokens of every whole text.

    ``tokenizer`` is a vocabulary file that all executors can read: ``.json`` of
    the tokenizers library or ``.model`` of sentencepiece. ``cache`` is a folder
    in shared storage; it need not exist. Runs may share it, at the same time
    too: a text that two of them append has two equal rows. Say
    ``drops_spaces`` if the tokenizer ignores white space but for splitting
    there; then texts that differ only in it count as one, and long texts are
    encoded in pieces.

    Returns ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``, a row for each row of
    ``docs``, whatever its key. Null texts have 0 of both.

    Only missing texts are moved: while they are few, Spark picks them out where
    they lie, and copies within a task are dropped before the shuffle.
    """
    spark, made_by = docs.sparkSession, tokenizer_version(tokenizer)
    digest = F.unhex(F.sha2(normal_text(F.col(text), drops_spaces), 256))
    keys = staged(spark, docs.select(F.col(key).alias("key"), digest.alias("digest"), F.coalesce(
        F.octet_length(text).cast("long"), F.lit(0)).alias("n_bytes")), "digests")
    missing = staged(spark, keys.select("digest").distinct().join(
        _stored(spark, cache, made_by), "digest", "left_anti"), "missing")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for piece in slices(batches, "text"):
            count = count or token_counter(tokenizer, drops_spaces)
            yield pa.RecordBatch.from_arrays(
                [pa.array([made_by] * piece.num_rows), piece.column("digest"),
                 pa.array(count(piece.column("text")), pa.int64())], ["tokenizer", "digest", "n_tokens"])

    texts = docs.select(digest.alias("digest"), normal_text(F.col(text), drops_spaces).alias("text"))
    with small_batches(spark):
        texts.dropDuplicates(["digest"]).join(missing, "digest", "left_semi") \
            .mapInArrow(encode, _CACHE).write.mode("append").parquet(cache)
    return keys.join(_stored(spark, cache, made_by), "digest").select(
        F.col("key").alias(key), "n_bytes", "n_tokens")
