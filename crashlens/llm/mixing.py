"""Mix document sources to target weights and deal the mix out to shards.

Every source's documents stand in a fixed random order, by a hash of their
key. A source gives its first documents in that order until its target is
met, after as many full passes as the target holds; one more document fills
what is left of the target best. The resulting sequence is cut into blocks of
about ``BLOCK_DOCS`` documents.

Which shard gets how many blocks of which source is drawn in a tree: the quotas
of a group of shards are split between its halves by a multivariate
hypergeometric draw, down to single shards. All blocks are used exactly once,
and every shard gets the mix that a full shuffle would give it. Only these
counts are drawn; a document finds its shard from its own hash, so no text
moves until the shards are written.

Everything here is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from crashlens.llm.columns import free_name
from crashlens.llm.components import staged

BLOCK_DOCS = 16
WORD = r"[^\x20\x09-\x0D]+"
#: Places in the random order are numbers below 2^63, looked up in 2^12 bins first.
_BIN_SHIFT = 51


def word_count(text: str) -> Column:
    """Words of a text, ended by white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _place(key: str) -> Column:
    """A document's place in the random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 1)


def _targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    Sources share the total by weight. Where that exceeds ``most`` times a
    source's size, the source gets that much and the others share the rest. In
    ascending order of the share at which they are full, the full sources come
    first, so running sums find them without a loop.
    """
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    number = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sources.withColumn("number", number).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("number") % len(weights) + 1)) \
        .withColumn("room", most * F.col("source_size")).withColumn("full_at", F.col("room") / F.col("weight"))
    before = W.orderBy("full_at", "number").rowsBetween(W.unboundedPreceding, -1)
    total = share * F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("total", total).withColumn("full", left > F.col("full_at") * open_weight)
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(everything)
    level = rest / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("room")).otherwise(F.least("room", F.col("weight") * level))
    return sources.select("source", "number", "docs", "source_size", target.alias("target"))


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Full passes over each source, and the last place of the partial pass (-1 for none).

    The place is found among bins first and then among the documents of one
    bin, so no task sorts a whole source.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = targets.withColumn("passes", passes.cast("long")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))
    bins = sizes.groupBy("source", F.shiftright("place", _BIN_SHIFT).alias("bin")).agg(F.sum("size").alias("size"))
    running = W.partitionBy("source").orderBy("bin").rowsBetween(W.unboundedPreceding, 0)
    bins = bins.withColumn("upto", F.sum("size").over(running)).withColumn("before", F.col("upto") - F.col("size"))
    same = bins["source"].eqNullSafe(wanted["source"])
    edge = bins.join(wanted, same & (bins["before"] <= wanted["rest"]) & (bins["upto"] > wanted["rest"])).select(
        bins["source"].alias("edge_source"), "bin", "before", "rest")
    inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("edge_source"))
                        & (F.shiftright("place", _BIN_SHIFT) == F.col("bin"))) \
        .groupBy("edge_source", "bin", "before", "rest", "place").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(
        W.partitionBy("edge_source").orderBy("place").rowsBetween(W.unboundedPreceding, 0))
    last = inside.withColumn("taken", upto <= F.col("rest")).groupBy("edge_source", "bin").agg(
        F.max(F.when(F.col("taken"), F.col("place"))).alias("last"))
    start = F.shiftleft(F.col("bin").cast("long"), _BIN_SHIFT) - 1
    return wanted.join(last, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
        "source", "number", "docs", "source_size", "target", "passes", "rest",
        F.when(F.col("rest") > 0, F.coalesce("last", start, F.lit(-1))).otherwise(-1).cast("long").alias("cut"))


def _with_filler(sizes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add the place of one more document, the one that best fills what is left of each target."""
    def of_source(name: str) -> Column:
        return sizes["source"].eqNullSafe(F.col(name))

    edges = cuts.select(F.col("source").alias("cut_source"), "cut", "rest")
    taken = sizes.join(edges, of_source("cut_source")).groupBy("cut_source", "cut", "rest").agg(
        F.sum(F.when(F.col("place") <= F.col("cut"), F.col("size")).otherwise(0)).alias("taken")) \
        .select(F.col("cut_source").alias("gap_source"), "cut", (F.col("rest") - F.col("taken")).alias("gap"))
    off = F.abs(F.col("size") - F.col("gap"))
    filler = sizes.join(taken, of_source("gap_source")).where((F.col("place") > F.col("cut")) & (off < F.col("gap"))) \
        .groupBy("gap_source").agg(F.min(F.struct(off.alias("off"), F.col("place"))).alias("best"))
    return cuts.join(filler, cuts["source"].eqNullSafe(F.col("gap_source")), "left").select(
        *cuts.drop("rest").columns, F.coalesce("best.place", F.lit(-1)).alias("filler"))


#: Draws ``n`` of ``all`` blocks without replacement and tells how many are
#: among ``own`` given ones. ``chance`` is a number from 0 to 1. The
#: probabilities follow from each other by their ratio, within nine standard
#: deviations of the mean.
_DRAW = """
transform(array(named_struct('n', {n}, 'own', {own}, 'all', {all}, 'mean', {n} * {own} / greatest({all}, 1.0D))),
  d -> transform(array(9 * sqrt(greatest(d.mean * (1 - d.own / greatest(d.all, 1.0D)), 0.0D)) + 3),
    reach -> transform(array(sequence(
        cast(greatest(0.0D, d.n + d.own - d.all, floor(d.mean - reach)) as bigint),
        cast(least(d.n, d.own, ceil(d.mean + reach)) as bigint))),
      range -> transform(array(aggregate(range, named_struct('p', 1.0D, 'sum', 0.0D),
          (s, k) -> named_struct(
            'p', s.p * (d.own - k) * (d.n - k) / ((k + 1.0D) * greatest(d.all - d.own - d.n + k + 1.0D, 1.0D)),
            'sum', s.sum + s.p)).sum),
        total -> aggregate(range, named_struct('p', 1.0D, 'sum', 0.0D, 'pick', -1.0D),
          (s, k) -> named_struct(
            'p', s.p * (d.own - k) * (d.n - k) / ((k + 1.0D) * greatest(d.all - d.own - d.n + k + 1.0D, 1.0D)),
            'sum', s.sum + s.p,
            'pick', if(s.pick < 0 and s.sum + s.p >= {chance} * total, cast(k as double), s.pick)),
          s -> if(s.pick < 0, cast(element_at(range, -1) as double), s.pick)))[0])[0])[0])[0]
"""

#: Splits the quotas of a tree node: each source in turn gives its share of the
#: blocks that the left half still needs, out of all that are left.
_SPLIT = """
aggregate(quotas, named_struct('need', need, 'all', aggregate(quotas, 0.0D, (s, q) -> s + q),
                               'left', cast(array() as array<double>)),
  (a, q) -> transform(array({draw}), got -> named_struct(
    'need', a.need - got, 'all', a.all - q, 'left', concat(a.left, array(got))))[0],
  a -> a.left)
""".format(draw=_DRAW.format(
    n="a.need", own="q", all="a.all",
    chance="(shiftrightunsigned(xxhash64('split', node, shards, size(a.left)), 11) / 9007199254740992.0D)"))


def shard_quotas(blocks: DataFrame, shards: int) -> DataFrame:
    """Deal each source's blocks out to ``shards`` shards.

    ``blocks`` has ``number`` (sources from 0 on, without gaps) and ``quota``.
    Returns ``number`` and ``ends``, for each shard the number of the source's
    blocks that it and the shards before it get.
    """
    ordered = F.array_sort(F.collect_list(F.struct("number", F.col("quota").cast("double").alias("quota"))))
    tree = blocks.groupBy().agg(F.transform(ordered, lambda x: x["quota"]).alias("quotas")) \
        .select(F.lit(0).alias("node"), F.lit(shards).alias("shards"), "quotas")
    width = shards
    while width > 1:
        half = (F.col("shards") / 2).cast("int")
        need = F.aggregate("quotas", F.lit(0.0), lambda s, q: s + q) * half / F.col("shards")
        split = tree.withColumn("half", half).withColumn("need", F.round(need)).withColumn("left", F.expr(_SPLIT))
        right = F.zip_with("quotas", "left", lambda q, got: q - got)
        sides = F.when(F.col("shards") > 1, F.array(
            F.struct(F.col("node"), F.col("half").alias("shards"), F.col("left").alias("quotas")),
            F.struct((F.col("node") + F.col("half")).alias("node"), (F.col("shards") - F.col("half")).alias("shards"),
                     right.alias("quotas")))).otherwise(F.array(F.struct("node", "shards", "quotas")))
        tree = split.select(F.explode(sides).alias("side")).select("side.*")
        width = -(-width // 2)
    each = tree.select("node", F.posexplode("quotas").alias("number", "quota"))
    upto = F.sum("quota").over(W.partitionBy("number").orderBy("node").rowsBetween(W.unboundedPreceding, 0))
    return each.withColumn("upto", upto.cast("long")).groupBy("number").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("node", "upto"))), lambda x: x["upto"]).alias("ends"))


def plan_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
             weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             shards: int = 16) -> DataFrame:
    """How much to take from each source, and which shard gets which part: a row for each source.

    Sources in code-point order, null last, weigh ``weights`` in turn. The mix
    has ``share`` times the words of all documents, and no source gives more
    than ``most`` times its own. Sources without words give nothing.
    """
    sizes = staged(docs.sparkSession, docs.select(
        F.col(source).alias("source"), word_count(text).alias("size"), _place(key).alias("place")), "sizes")
    cuts = staged(docs.sparkSession, _cuts(sizes, _targets(sizes, weights, share, most)), "cuts")
    cuts = staged(docs.sparkSession, _with_filler(sizes, cuts), "cuts") \
        .withColumn("blocks", F.ceil(F.col("docs") / BLOCK_DOCS))
    part = F.ceil((F.col("cut") + 1).cast("double") / F.lit(2.0**63) * F.col("blocks"))
    quotas = shard_quotas(cuts.select("number", (F.col("passes") * F.col("blocks") + part).alias("quota")), shards)
    return staged(docs.sparkSession, cuts.join(quotas, "number"), "mix")


def mix_sources(docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source",
                result: str = "mix") -> DataFrame:
    """``docs`` with a column that tells which part each document has in the mix.

    The column holds ``source_size``, ``target`` and ``shards``: the shard of
    each copy of the document, empty if the mix leaves it out. Rows with equal
    keys in a source are taken or left together; null keys and sources are
    ordinary ones. All other columns pass through.
    """
    names = {name: free_name(docs.columns, f"_{name}") for name in plan.columns}
    plan = plan.select(*(F.col(name).alias(to) for name, to in names.items()))
    place, col = _place(key), {name: F.col(to) for name, to in names.items()}
    copies = col["passes"] + ((place <= col["cut"]) | (place == col["filler"])).cast("long")
    block = F.floor(place.cast("double") / F.lit(2.0**63) * col["blocks"])

    def shard(copy: Column) -> Column:
        at = copy * col["blocks"] + F.least(block, col["blocks"] - 1)
        return F.least(F.size(F.filter(col["ends"], lambda end: end <= at)), F.size(col["ends"]) - 1)

    zero = F.lit(0).cast("long")
    shards = F.when(copies > 0, F.transform(F.sequence(zero, F.greatest(copies - 1, zero)), shard)).otherwise(
        F.array().cast("array<int>"))
    mixed = F.struct(col["source_size"].alias("source_size"), col["target"].alias("target"), shards.alias("shards"))
    return docs.join(plan, F.col(source).eqNullSafe(col["source"])).select(
        *(docs[name] for name in docs.columns), mixed.alias(free_name(docs.columns, result)))


def deal_out(mixed: DataFrame, key: str = "doc_id", mix: str = "mix") -> DataFrame:
    """The mix itself: a row for each copy, shards apart from each other, each in random order."""
    shard, order = free_name(mixed.columns, "shard"), free_name(mixed.columns, "order")
    rows = mixed.select("*", F.posexplode(F.col(f"{mix}.shards")).alias(order, shard)) \
        .withColumn(order, F.xxhash64(F.col(order), F.col(key), F.lit("order")))
    return rows.repartition(shard).sortWithinPartitions(shard, order).drop(mix, order, shard)
