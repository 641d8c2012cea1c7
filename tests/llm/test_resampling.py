"""Resampling and its checksums against plain implementations, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from crashlens.llm.crc import span_checksums
from crashlens.llm.resampling import draw_like_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string"


def test_checksums_match_zlib():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 256, 50_000).astype(np.uint8)
    lengths = np.concatenate([np.arange(1, 270), [40_000]])
    starts = rng.integers(0, 10_000, len(lengths))
    want = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]
    assert span_checksums(data, starts, starts + lengths).tolist() == want
    assert len(span_checksums(data, starts[:0], starts[:0])) == 0


def made_up_texts():
    rng = random.Random(3)
    plain, special = [f"w{n}" for n in range(200)], [f"Exam{n}" for n in range(40)]
    out = [None, "", " ,.", "few words", "É ß-ü漢字 " * 12, "x" * 5000 + " a" * 30]
    for n in range(120):
        out.append(" ".join(rng.choices(plain + special * (n % 3), k=rng.randint(5, 60))))
    return out, [" ".join(rng.choices(special, k=30)) for _ in range(20)] + [None, ""]


def plain_draw(rows, target, percent, least, longest, buckets):
    def features(text):
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = [(key, *features(text)) for key, text, *_ in rows]
    s = Counter(bucket for _, _, part in found for bucket in part)
    t = Counter(bucket for text in target for bucket in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    out = []
    for key, words, part in found:
        weight = sum(gain[b] for b in part) // len(part) if part else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(part), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                    words >= least])
    ranked = sorted((row for row in out if row[4]), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: n for n, row in enumerate(ranked[: len(ranked) * percent // 100], 1)}
    return sorted((*row[:4], ranks.get(row[0])) for row in out)


@pytest.mark.parametrize(("percent", "least", "longest", "buckets"), [(10, 20, 1, 10_000), (50, 5, 3, 97)])
def test_draw_matches_a_plain_implementation(spark, percent, least, longest, buckets):
    texts, target = made_up_texts()
    rows = [(n, text, "x", None) for n, text in enumerate(texts)]
    found = draw_like_target(spark.createDataFrame(rows, SCHEMA).repartition(4),
                             spark.createDataFrame([(text,) for text in target], "text string"),
                             percent, least, longest, buckets)
    assert sorted(map(tuple, found.collect())) == plain_draw(rows, target, percent, least, longest, buckets)


def test_drawn_documents_resemble_the_target(spark):
    rng = random.Random(4)
    kinds = [[f"plain{n}" for n in range(50)], [f"exam{n}" for n in range(50)]]
    rows = [(n, " ".join(rng.choices(kinds[n % 4 == 0], k=30)), None, None) for n in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(kinds[1], k=30)),) for _ in range(100)], "text string")
    drawn = draw_like_target(spark.createDataFrame(rows, SCHEMA), target).where("rank IS NOT NULL").collect()
    assert len(drawn) == 40 and sum(row["doc_id"] % 4 == 0 for row in drawn) > 25


def test_draw_of_odd_tables(spark):
    nothing, long = spark.createDataFrame([], SCHEMA), "same words " * 20
    assert draw_like_target(nothing, nothing).count() == 0
    rows = [(None, long, None, None), (None, long, None, None), (4, long, None, None), (4, long, None, None), (5, None, None, None)]
    found = draw_like_target(spark.createDataFrame(rows, SCHEMA), nothing, 50).collect()
    assert len(found) == 5 and sorted(row["rank"] for row in found if row["rank"]) == [1, 2]
