"""Group documents that are exact or near copies of each other.

Two documents link when the Jaccard similarity of their word n-gram sets
reaches a bound. The result names each document's group: all documents that
links connect. No link between different texts is missed, at any group size.

How it works, from the whole corpus to the few documents that matter:

1. Every document's n-grams are fingerprinted where it lies. Those that fall
   into a fixed part of the fingerprint range are sent to the task that owns
   them, which finds out which ones occur in more than one document. Linked
   documents differ in few n-grams, so a document with too many n-grams of its
   own has no partner. Most documents end here.
2. Documents with the same set become one class, represented by its smallest key.
3. Representatives with the same leading n-gram, under each of four orders,
   meet in one task and are joined over a prefix tree. Popular leading n-grams
   are dealt out over many trees; their smallest key sits in all of them and
   holds the parts together. A second pass seats the documents that are still
   apart with all others of the same leading n-gram.
4. What four leading n-grams may miss is found exactly: representatives of
   different groups that share one of their first n-grams, rarest first, are
   compared. Any linked pair shares one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import staged
from crashlens.llm.exchange import add_vectors, range_count, range_cuts, text_batches
from crashlens.llm.trie_join import similar, trie_links
from crashlens.llm.words import mix, shingle_sets, slices, split_words
from crashlens.operators.graphs import connected_components

#: Part of the fingerprint range whose n-grams are looked up, in eighths. It
#: must exceed the share in which linked sets may differ; the rest is margin.
REGION_EIGHTHS = 3
#: Sets that one prefix tree joins at a time.
TREE_SETS = 512
SEEDS = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93),
         np.uint64(0xA0761D6478BD642F))
SKETCH_SLOTS = 1 << 20

_PROFILE = ("part int, id long, n long, fp long, shared long, region long, "
            "tokens binary, owners binary, sets binary")


def _differ(n: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams of a set of ``n`` a linked set may lack."""
    return n - -(-percent * n // 100)


def _profiles(docs: DataFrame, size: int, ranges: int) -> DataFrame:
    """A row for each document, and packed rows of the n-grams to look up."""
    limit = np.uint64(REGION_EIGHTHS << 61)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_batches(batches, "text"):
            values, owners, counts, ids, prints = [], [], [], [], []
            done = 0
            for piece in group:
                grams, first = shingle_sets(split_words(piece.column("text")), size)
                n = np.diff(first)
                own = np.repeat(np.arange(len(n)), n)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)])
                prints.append(mix(sums[first[1:]] - sums[first[:-1]]))
                inside = grams < limit
                values.append(grams[inside])
                owners.append(own[inside] + done)
                counts.append(n)
                ids.append(piece.column("id").to_numpy(zero_copy_only=False))
                done += len(n)
            value, owner = np.concatenate(values), np.concatenate(owners)
            n, fp = np.concatenate(counts), np.concatenate(prints).view(np.int64)
            order = np.argsort(value, kind="stable")
            value, owner = value[order], owner[order]
            region = np.bincount(owner, minlength=done)
            # An n-gram that the batch has more than once is shared already; one entry stands for all.
            starts = np.concatenate([[True], value[1:] != value[:-1]]) if len(value) else np.zeros(0, bool)
            run_no = np.cumsum(starts) - 1
            several = (np.bincount(run_no) > 1)[run_no] if len(value) else starts
            shared = np.bincount(owner[several], minlength=done)
            owner = np.where(several, done, owner)[starts].astype("<u4")
            value = value[starts]
            key = np.concatenate(ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(key % ranges, pa.int32()), "id": pa.array(key), "n": pa.array(n, pa.int64()),
                "fp": pa.array(fp), "shared": pa.array(shared, pa.int64()), "region": pa.array(region, pa.int64()),
                **{name: pa.nulls(done, pa.binary()) for name in ("tokens", "owners", "sets")}})
            cuts = range_cuts(value, ranges)
            rows = [r for r in range(ranges) if cuts[r + 1] > cuts[r]]
            packed = {"tokens": [], "owners": [], "sets": []}
            for r in rows:
                part = slice(cuts[r], cuts[r + 1])
                # Within a range 32 bits tell n-grams apart; a rare mix-up only keeps a document in play.
                low = (value[part] * np.uint64(ranges)) >> np.uint64(32)
                used, local = np.unique(owner[part], return_inverse=True)
                packed["tokens"].append(low.astype("<u4").tobytes())
                packed["owners"].append(local.astype("<u2" if len(used) < 1 << 16 else "<u4").tobytes())
                packed["sets"].append(np.append(fp, 0)[used].tobytes())
            nothing = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(rows, pa.int32()),
                **{name: nothing for name in ("id", "n", "fp", "shared", "region")},
                **{name: pa.array(column, pa.binary()) for name, column in packed.items()}})

    return docs.mapInArrow(run, _PROFILE)


_PARTS = ["part", "id", "n", "fp", "shared", "region", "fps", "counts"]


def _count_shared(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Pass document rows on; for each set, count its n-grams that other batches have too.

    The counts leave packed by range of the set fingerprint, to be added up there.
    """
    packed: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        alone = batch.column("tokens").is_null()
        docs = batch.filter(alone)
        yield pa.RecordBatch.from_arrays([*(docs.column(name) for name in _PARTS[:6]),
                                          *[pa.nulls(docs.num_rows, pa.binary())] * 2], _PARTS)
        rest = batch.filter(pc.invert(alone))
        for part, tokens, owners, sets in zip(*(rest.column(c).to_pylist() for c in
                                                ("part", "tokens", "owners", "sets")), strict=True):
            token = np.frombuffer(tokens, "<u4")
            owner = np.frombuffer(owners, f"<u{len(owners) // len(token)}")
            packed.setdefault(part, []).append((token, np.frombuffer(sets, np.uint64)[owner]))
    sums: list[tuple[np.ndarray, np.ndarray]] = []
    for entries in packed.values():
        token = np.concatenate([t for t, _ in entries])
        owner = np.concatenate([o for _, o in entries])
        order = np.argsort(token, kind="stable")
        same = token[order][1:] == token[order][:-1]
        shared = np.zeros(len(token), dtype=bool)
        shared[order[1:]] |= same
        shared[order[:-1]] |= same
        sums.append(np.unique(owner[shared & (owner != 0)], return_counts=True))
    fp, count = _added(sums)
    cuts = range_cuts(fp, ranges)
    rows = [r for r in range(ranges) if cuts[r + 1] > cuts[r]]
    nothing = pa.nulls(len(rows), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int32()), *[nothing] * 5,
         pa.array([fp[cuts[r] : cuts[r + 1]].tobytes() for r in rows], pa.binary()),
         pa.array([count[cuts[r] : cuts[r + 1]].tobytes() for r in rows], pa.binary())], _PARTS)


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints in ascending order with the sums of their counts."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    fp, which = np.unique(np.concatenate([f for f, _ in parts]), return_inverse=True)
    total = np.zeros(len(fp), dtype=np.int64)
    np.add.at(total, which, np.concatenate([c for _, c in parts]))
    return fp.view(np.uint64), total


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(np.frombuffer(fp, np.uint64), np.frombuffer(count, np.int64)) for batch in batches
             for fp, count in zip(batch.column("fps").to_pylist(), batch.column("counts").to_pylist(), strict=True)]
    fp, total = _added(parts)
    yield pa.RecordBatch.from_arrays([pa.array(fp.view(np.int64)), pa.array(total)], ["fp", "found"])


def _token_sets(docs: DataFrame, size: int) -> DataFrame:
    """Each document's n-gram set, with its leading n-gram under each order."""
    leads = _leads()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            grams, first = shingle_sets(split_words(piece.column("text")), size)
            rows = np.flatnonzero(np.diff(first))
            least = [np.minimum.reduceat(mix(grams ^ seed), first[rows]).view(np.int64) if len(rows) else []
                     for seed in SEEDS]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(rows)), pa.array(np.diff(first)[rows], pa.int64()),
                 pa.array([grams[first[r] : first[r + 1]].tobytes() for r in rows], pa.binary()),
                 *(pa.array(lead, pa.int64()) for lead in least)], ["id", "n", "tokens", *leads])

    return docs.mapInArrow(run, "id long, n long, tokens binary, " + ", ".join(f"{lead} long" for lead in leads))


def _sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in column.to_pylist()]


def _leads() -> list[str]:
    return [f"lead{k}" for k in range(len(SEEDS))]


def _members(sets: DataFrame) -> DataFrame:
    """Each set's leading n-gram under each order, as rows."""
    pairs = F.explode(F.array(*(F.struct(F.lit(k).alias("turn"), F.col(lead).alias("lead"))
                                for k, lead in enumerate(_leads()))))
    return sets.select("id", pairs.alias("x")).select("id", "x.*")


def _first_seats(sets: DataFrame) -> DataFrame:
    """Deal the sets with one leading n-gram out over trees; the smallest key sits in all of them."""
    members = _members(sets)
    groups = members.groupBy("turn", "lead").agg(F.count("*").alias("size"), F.min("id").alias("center")) \
        .where("size > 1").withColumn("trees", F.ceil(F.col("size") / TREE_SETS))
    every = F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)
    own = F.array(F.pmod(F.xxhash64("id"), "trees"))
    return members.join(groups, ["turn", "lead"]).select(
        "id", "turn", "lead", F.explode(F.when(F.col("id") == F.col("center"), every).otherwise(own)).alias("tree"))


def _second_seats(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Seat all pairs that share a leading n-gram but not yet a group in a common tree.

    In each lead's set of documents, those of the smallest group ("inner") are
    dealt out once, and every part of the others ("outer") meets every part of
    the inner ones and of the outer ones.
    """
    members = _members(sets).join(groups.hint("merge"), F.col("id") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "id"))
    largest = members.groupBy("turn", "lead", "component").agg(F.count("*").alias("size")) \
        .groupBy("turn", "lead").agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("size")) \
        .where("size > top.size")
    half = TREE_SETS // 2
    inner = F.ceil(F.col("top.size") / half)
    outer = F.ceil((F.col("size") - F.col("top.size")) / half)
    shares = largest.select("turn", "lead", F.col("top.component").alias("main"), inner.alias("inner"),
                            outer.alias("outer"))
    spread = F.xxhash64("id")
    zero = F.lit(0).cast("long")

    def tree(kind: str, left: F.Column, right: F.Column) -> F.Column:
        return F.xxhash64(F.lit(kind), left.cast("long"), right.cast("long"))

    a, b = F.pmod(spread, "inner"), F.pmod(spread, "outer")
    inner_trees = F.transform(F.sequence(zero, F.col("outer") - 1), lambda k: tree("inner", a, k))
    outer_trees = F.concat(
        F.transform(F.sequence(zero, F.col("inner") - 1), lambda k: tree("inner", k, b)),
        F.transform(F.sequence(zero, F.col("outer") - 1), lambda k: tree("outer", F.least(b, k), F.greatest(b, k))))
    trees = F.when(F.col("component") == F.col("main"), inner_trees).otherwise(outer_trees)
    return members.join(shares, ["turn", "lead"]).select("id", "turn", "lead", F.explode(trees).alias("tree"))


def _tree_links(sets: DataFrame, seats: DataFrame, percent: int) -> DataFrame:
    """Links among the sets that sit in the same tree, as stars around each smallest key."""
    seated = seats.hint("merge").join(sets.select("id", "tokens"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(ids: list[int], tokens: list[np.ndarray]) -> pa.RecordBatch:
            pairs = trie_links(tokens, percent)
            top = list(range(len(ids)))

            def root(i: int) -> int:
                while top[i] != i:
                    top[i] = i = top[top[i]]
                return i

            for a, b in pairs:
                a, b = root(a), root(b)
                if a != b:
                    top[a if ids[a] > ids[b] else b] = b if ids[a] > ids[b] else a
            moved = [i for i in range(len(ids)) if root(i) != i]
            return pa.RecordBatch.from_arrays([pa.array([ids[i] for i in moved], pa.int64()),
                                               pa.array([ids[root(i)] for i in moved], pa.int64())], ["a", "b"])

        group, ids, tokens = None, [], []
        for batch in batches:
            for now, id_, value in zip(zip(*(batch.column(c).to_pylist() for c in ("turn", "lead", "tree")),
                                           strict=True), batch.column("id").to_pylist(),
                                       _sets(batch.column("tokens")), strict=True):
                if now != group and ids:
                    yield links(ids, tokens)
                    ids, tokens = [], []
                group = now
                ids.append(id_)
                tokens.append(value)
        if ids:
            yield links(ids, tokens)

    order = ["turn", "lead", "tree"]
    return seated.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long")


def _frequency_sketch(sets: DataFrame) -> np.ndarray:
    """How many sets have an n-gram of each slot: a table of fixed size, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        total = np.zeros(SKETCH_SLOTS, dtype=np.int64)
        for batch in batches:
            for value in _sets(batch.column("tokens")):
                total[(value % np.uint64(SKETCH_SLOTS)).astype(np.int64)] += 1
        yield total

    return add_vectors(sets.select("tokens"), count, SKETCH_SLOTS)


def _remaining_links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different groups that share no leading n-gram, all of them."""
    sketch = sets.sparkSession.sparkContext.broadcast(_frequency_sketch(sets))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        popular = np.log2(sketch.value + 1).astype(np.uint64)
        for batch in batches:
            for id_, value in zip(batch.column("id").to_pylist(), _sets(batch.column("tokens")), strict=True):
                place = popular[(value % np.uint64(SKETCH_SLOTS)).astype(np.int64)]
                first = value[np.lexsort((value, place))][: int(_differ(len(value), percent)) + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), id_)), pa.array(np.full(len(first), len(value))),
                     pa.array(first.view(np.int64))], ["id", "n", "token"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = _sets(batch.column("left")), _sets(batch.column("right"))
            hits = [bool(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent))
                    for a, b in zip(left, right, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(hits, pa.bool_()))

    posts = sets.select("id", "tokens").mapInArrow(prefixes, "id long, n long, token long") \
        .join(groups.hint("merge"), F.col("id") == F.col("node"), "left") \
        .select("token", "id", "n", F.coalesce("component", "id").alias("component"))
    mixed = posts.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .where("lo < hi").select("token")
    posts = staged(sets.sparkSession, posts.join(mixed, "token", "left_semi").join(
        sets.select("id", F.array(*_leads()).alias("leads")), "id"), "posts")
    left = posts.select("token", F.col("id").alias("a"), F.col("n").alias("na"), F.col("component").alias("ca"),
                        F.col("leads").alias("la"))
    right = posts.select("token", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb"),
                         F.col("leads").alias("lb"))
    sized = (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    met = [F.col("la")[k] == F.col("lb")[k] for k in range(len(SEEDS))]
    pairs = left.join(right, "token").where((F.col("ca") < F.col("cb")) & sized & ~reduce(or_, met)).select("a", "b").distinct()
    return pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("left")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("right")), "b") \
        .mapInArrow(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                     percent: int = 75) -> DataFrame:
    """The group of each document, by word n-grams of ``size`` words.

    Two documents link when ``100 * intersection >= percent * union`` of their
    distinct n-gram sets. Words are lower-cased (A-Z) and end at white space. A
    text with fewer words is one n-gram; a null or empty text has none and is
    a group of its own.

    Returns ``key``, ``n_shingles`` (size of the set) and ``component_id`` (the
    smallest key in the group), a row for each distinct key. Rows with a null
    key are left out. A key that occurs with several texts gets the largest
    ``n_shingles`` and the smallest group of any of them.

    ``percent`` must be over 62: documents may differ in no more n-grams than
    the part that is looked up.
    """
    if not 100 - 100 * REGION_EIGHTHS // 8 <= percent <= 100:
        raise ValueError("percent must lie between 63 and 100")
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    ranges = range_count(spark)
    parts = staged(spark, _profiles(docs, size, ranges).repartition("part").mapInArrow(
        lambda batches: _count_shared(batches, ranges),
        "part int, id long, n long, fp long, shared long, region long, fps binary, counts binary"), "profiles")
    found = parts.where("id IS NULL").select("part", "fps", "counts").repartition("part") \
        .mapInArrow(_add_counts, "fp long, found long")
    # Copies add up alike on both sides of the test.
    lacks = F.col("n") - F.ceil(percent * F.col("n") / 100)
    classes = parts.where("n > 0").groupBy("fp").agg(
        F.min("id").alias("head"), F.max("n").alias("n"), F.sum("shared").alias("shared"),
        F.sum("region").alias("region"), F.count("id").alias("copies")) \
        .join(found.hint("merge"), "fp", "left").withColumn("shared", F.col("shared") + F.coalesce("found", F.lit(0)))
    classes = staged(spark, classes.select(
        "fp", "head", (F.col("shared") >= F.col("region") - F.col("copies") * lacks).alias("open")), "classes")
    heads = classes.where("open").select(F.col("head").alias("id")).distinct()
    sets = staged(spark, _token_sets(docs.join(heads.hint("merge"), "id", "left_semi"), size), "sets")
    links = staged(spark, _tree_links(sets, _first_seats(sets), percent), "links")
    groups = connected_components(links)
    for find in (lambda: _tree_links(sets, _second_seats(sets, groups), percent),
                 lambda: _remaining_links(sets, groups, percent)):
        more = staged(spark, find(), "links")
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = connected_components(links)
    found = classes.join(groups, F.col("head") == F.col("node"), "left") \
        .select("fp", F.coalesce("component", "head").alias("component"))
    return parts.where("id IS NOT NULL").select("id", "n", "fp").join(found, "fp", "left").groupBy("id").agg(
        F.max("n").alias("n_shingles"), F.coalesce(F.min("component"), F.col("id")).alias("component_id")) \
        .withColumnRenamed("id", key)
