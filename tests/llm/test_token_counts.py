"""Token counts against the tokenizers themselves, and the cache of earlier counts."""

from __future__ import annotations

import os

import pytest

from crashlens.llm import token_counts
from crashlens.llm.token_counts import count_tokens, tokenizer_version

SCHEMA = "doc_id long, text string, n_tokens string"
TEXTS = [None, "", "  \n", "One  two\tthree", "one two three", "One two three", "don't<|endoftext|>stop <|ENDOFTEXT|> 12.5%",
         "é   ü ß ΣΑΣ 漢字", "word " * 30_000]


def plain_counts(path):
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return [len(pieces.encode(text or "")) for text in TEXTS]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("name", "drops_spaces"), [
    ("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_counts_match_the_tokenizer(spark, tmp_path, name, drops_spaces):
    rows = [(n % 7 or None, text, "x") for n, text in enumerate(TEXTS * 2)]
    found = count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer(name), str(tmp_path / "cache"),
                         drops_spaces=drops_spaces)
    want = [(key, len((text or "").encode()), count) for (key, text, _), count in
            zip(rows, plain_counts(tokenizer(name)) * 2, strict=True)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_only_distinct_new_texts_are_encoded(spark, tmp_path):
    cache, path = str(tmp_path / "cache"), tokenizer("word_bpe_49k.json")

    def run(texts, name=path):
        table = spark.createDataFrame([(n, text, None) for n, text in enumerate(texts)], SCHEMA)
        counts = {row["doc_id"]: row["n_tokens"] for row in count_tokens(table, name, cache, drops_spaces=True).collect()}
        return [counts[n] for n in range(len(texts))], spark.read.parquet(cache).count()

    assert run(["a b", "a  b", "a b", "c"]) == ([2, 2, 2, 1], 2)
    assert run(["c", "a b", "a\nb"]) == ([1, 2, 2], 2)
    assert run(["c", "d e f"]) == ([1, 3], 3)
    assert run([]) == ([], 3)
    assert run(["c"], tokenizer("byte_bpe_50k.json")) == ([1], 4)


def test_repeated_cache_rows_count_once(spark, tmp_path):
    cache, path = str(tmp_path / "cache"), tokenizer("word_bpe_49k.json")
    table = spark.createDataFrame([(1, "a b", None)], SCHEMA)
    count_tokens(table, path, cache)
    spark.read.parquet(cache).write.mode("append").parquet(cache)
    assert [tuple(row) for row in count_tokens(table, path, cache).collect()] == [(1, 3, 2)]


def test_tokenizer_version_changes_with_the_file(tmp_path, monkeypatch):
    file = tmp_path / "made_up.json"
    file.write_text("{}")
    before = tokenizer_version(str(file))
    assert before == tokenizer_version(str(file))
    monkeypatch.setattr(token_counts, "version", lambda library: "0")
    assert before != tokenizer_version(str(file))
