"""Write a corpus as token ids in binary files, and read it back.

A folder holds shards in document order and ``manifest.json``. A shard is two
files: ``*.ids``, the ids of all its documents one after the other as
little-endian unsigned integers, and ``*.npz``, where each document ends and
which keys the documents have, both Elias-Fano coded. A training job maps the
ids into memory and finds any document through the index without a table of
64-bit offsets.

Each task attempt writes files of its own name, and the manifest lists those
of the attempts that succeeded, so a lost executor or a repeated task never
leaves a mixed or half-written shard in use. Files go through Arrow's file
systems (local and shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import io
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import small_batches
from crashlens.llm.elias_fano import EliasFano
from crashlens.llm.words import slices, split_words

_LETTER, _DIGIT, _SIGN = 1, 2, 3


def _piece_classes() -> np.ndarray:
    """ASCII letters, digits and signs are encoded apart from each other.

    The apostrophe begins contractions, so no word is cut beside it or beside
    other characters.
    """
    classes = np.zeros(256, dtype=np.uint8)
    for byte in range(0x21, 0x7F):
        letter = chr(byte)
        classes[byte] = _LETTER if letter.isalpha() else _DIGIT if letter.isdigit() else _SIGN
    classes[ord("'")] = 0
    return classes


PIECE_CLASSES = _piece_classes()
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so each
    distinct word is encoded once and remembered in a table of fixed size; a
    newer word takes the place of an older one in the same slot.
    """

    SLOTS, WIDTH = 1 << 19, 8

    def __init__(self, path: str, separator: str = "<|endoftext|>"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer = self.tokenizer.normalizer
        self.separator, self.separator_id = separator, self.tokenizer.token_to_id(separator)
        self.keys = np.zeros(self.SLOTS, dtype=np.uint64)
        self.lengths = np.zeros(self.SLOTS, dtype=np.uint8)
        self.ids = np.zeros((self.SLOTS, self.WIDTH), dtype=np.uint32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; words go to the tokenizer in long joined texts."""
        out: list[list[int]] = [[]] * len(words)
        for normalizer, ascii_only in ((None, True), (self.normalizer, False)):  # lower-cased ASCII is normal already
            self.tokenizer.normalizer = normalizer
            mine = [i for i, word in enumerate(words) if word.isascii() == ascii_only]
            groups = [mine[k : k + 256] for k in range(0, len(mine), 256)]
            texts = [self.separator.join(words[i] for i in group) for group in groups]
            for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False),
                                      strict=True):
                ids = np.array(encoded.ids, dtype=np.uint32)
                ends = np.append(np.flatnonzero(ids == self.separator_id), len(ids)).tolist()
                ids, begin = ids.tolist(), 0
                for i, end in zip(group, ends, strict=True):
                    out[i], begin = ids[begin:end], end + 1
        return out

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each."""
        special = pc.fill_null(pc.match_substring(texts, "<|"), False)
        if not pc.any(special).as_py():
            return self._by_words(texts)
        # Special tokens tell upper from lower case, which words do not: such texts are encoded whole.
        ids, sizes = self._by_words(pc.if_else(special, None, texts))
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for place in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            parts[place] = np.array(self.tokenizer.encode(texts[place].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.array([len(part) for part in parts])

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, classes=PIECE_CLASSES)
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        slot = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        known = (self.keys[slot] == hashes) & (self.lengths[slot] > 0)
        lengths = np.where(known, self.lengths[slot], 0).astype(np.int64)
        new = np.flatnonzero(~known)
        lower = ASCII_LOWER[words.data].tobytes()
        spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
        encoded = self._encode([lower[a:b].decode("utf-8", "replace") for a, b in spans])
        lengths[new] = [len(ids) for ids in encoded]
        offsets = np.cumsum(lengths) - lengths
        flat = np.zeros(int(lengths.sum()), dtype=np.uint32)
        old = np.flatnonzero(known)
        for k in range(self.WIDTH):
            some = old[lengths[old] > k]
            flat[offsets[some] + k] = self.ids[slot[some], k]
        sizes = lengths[new]
        values = np.fromiter((i for ids in encoded for i in ids), dtype=np.uint32, count=int(sizes.sum()))
        inner = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        flat[np.repeat(offsets[new], sizes) + inner] = values
        short = new[(sizes <= self.WIDTH) & (sizes > 0)]
        self.keys[slot[short]], self.lengths[slot[short]] = hashes[short], lengths[short]
        for k in range(self.WIDTH):
            # Two new words may share a slot; the later one wins in every column.
            some = short[lengths[short] > k]
            winner = some[self.keys[slot[some]] == hashes[some]]
            self.ids[slot[winner], k] = flat[offsets[winner] + k]
        each = lengths[which]
        before = np.cumsum(each) - each
        out = flat[np.repeat(offsets[which] - before, each) + np.arange(int(each.sum()))]
        totals = np.append(before, each.sum())[words.first]
        return out, np.diff(totals)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "file://" + "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), os.path.abspath(folder))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = 1) -> dict:
    """Encode every text and write all ids in ascending order of ``key``.

    Each document's ids are followed by ``end_id``, so null and empty texts
    have one id. ``key`` is an integer column; null keys come first, and
    repeated keys stay as they are. Other columns are not written. ``folder``
    must be new and lie in storage that all executors share. Returns the
    manifest.
    """
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True), end_id + 1)
    kind = "<u2" if largest <= 1 << 16 else "<u4"
    place, path = _file_system(folder)
    place.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, store, root = None, *_file_system(folder)
        keys, ends, total, nulls = [], [], 0, 0
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        out = None
        for piece in slices(batches, "text"):
            if out is None:
                encoder, out = WordEncoder(tokenizer), store.open_output_stream(f"{root}/{name}.ids")
            ids, sizes = encoder(piece.column("text"))
            stops = np.cumsum(sizes + 1)
            closed = np.full(int(stops[-1]), end_id, dtype=kind)
            closed[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes)] = ids
            out.write(closed.tobytes())
            ends.append(stops + total)
            total += int(stops[-1])
            nulls += piece.column("key").null_count
            keys.append(piece.column("key").drop_null().to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        numbers = np.concatenate(keys)
        least = int(numbers[0]) if len(numbers) else 0
        index = io.BytesIO()
        np.savez(index, least=np.array([least, nulls]), **EliasFano.encode(np.concatenate(ends)).arrays("ends"),
                 **EliasFano.encode(numbers - least).arrays("keys"))
        with store.open_output_stream(f"{root}/{name}.npz") as file:
            file.write(index.getvalue())
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "tokens": total,
                                           "docs": nulls + len(numbers)}])

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key")
    with small_batches(docs.sparkSession):
        done = ordered.mapInArrow(write, "shard long, name string, tokens long, docs long").collect()
    shards, start = [], 0
    for row in sorted(done):
        shards.append({"name": row["name"], "start": start, "tokens": row["tokens"], "docs": row["docs"]})
        start += row["tokens"]
    manifest = {"type": kind, "end_id": end_id, "tokens": start, "shards": shards}
    with place.open_output_stream(f"{path}/manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return manifest


class Shard:
    """One shard of a token folder, opened for reading."""

    def __init__(self, folder: str, name: str, kind: str):
        store, root = _file_system(folder)
        with store.open_input_file(f"{root}/{name}.npz") as file:
            parts = np.load(io.BytesIO(file.read()))
        self.least, self.nulls = parts["least"].tolist()
        self.ends, self.doc_keys = EliasFano.from_arrays(parts, "ends"), EliasFano.from_arrays(parts, "keys")
        self.kind, self.file = np.dtype(kind), store.open_input_file(f"{root}/{name}.ids")

    def keys(self) -> list[int | None]:
        return [None] * self.nulls + (self.doc_keys.decode() + self.least).tolist()

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to ``last`` of the shard."""
        size = self.kind.itemsize
        return np.frombuffer(self.file.read_at((last - first) * size, first * size), dtype=self.kind)

    def document(self, index: int) -> np.ndarray:
        """The ids of one document, its end id included."""
        return self.read(self.ends[index - 1] if index else 0, self.ends[index])


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """The documents of a token folder, in a task for each shard.

    Returns ``key``, ``start`` (ids before the document in the whole folder),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and, if wanted, ``ids``.
    """
    store, root = _file_system(folder)
    with store.open_input_file(f"{root}/manifest.json") as file:
        manifest = json.loads(file.read())
    shards, kind = manifest["shards"], manifest["type"]
    schema = f"`{key}` long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            shard = Shard(folder, shards[number]["name"], kind)
            keys, ends = shard.keys(), np.concatenate([[0], shard.ends.decode()])
            at = 0
            while at < len(keys):
                stop = min(max(at + 1, int(np.searchsorted(ends, ends[at] + (1 << 20), side="right")) - 1), len(keys))
                ids = shard.read(int(ends[at]), int(ends[stop])).astype("<u4")
                cuts = (ends[at : stop + 1] - ends[at]).tolist()
                pieces = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                columns = [pa.array(keys[at:stop], pa.int64()), pa.array(ends[at:stop] + shards[number]["start"]),
                           pa.array(np.diff(ends[at : stop + 1])),
                           pa.array([zlib.crc32(piece.tobytes()) for piece in pieces], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    columns, [key, "start", "n_tokens", "ids_crc32", *["ids"] * with_ids])
                at = stop

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, schema)
