"""Find misspelt labels, which the analyses miss because they compare labels exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import FACTOR_COLUMNS
from crashlens.session import fresh_dir

#: The columns of each feed that hold one of a limited set of labels.
LABEL_COLUMNS = {
    "persons": ("prsn_gndr_id", "prsn_injry_sev_id", "prsn_ethnicity_id", "drvr_lic_type_id", "drvr_lic_state_id"),
    "units": ("unit_desc_id", "veh_body_styl_id", "veh_make_id", "veh_color_id", "veh_lic_state_id",
              "fin_resp_type_id", "veh_dmag_scl_1_id", "veh_dmag_scl_2_id", *FACTOR_COLUMNS),
}
#: A label is common beside another one if it has this many times as many rows.
TIMES_COMMONER = 20
#: Shorter words differ too easily by one character without being the same word.
LEAST_LETTERS = 5

_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _plain(label: str) -> Column:
    """The label without outer spaces, with A-Z in upper case."""
    return F.translate(F.trim(label), _LETTERS, _LETTERS.upper())


def _keys(words: str) -> Column:
    """Texts that a label shares with every label one character away.

    Words within one edit of each other have a text in common among
    themselves and what is left of them after removing one character. So there
    is a key for each word and each character in it, and one for the whole label.
    """
    def without(word: Column, at: Column, letter: Column) -> Column:
        rest = F.concat(F.substr(word, F.lit(1), letter - 1), F.substr(word, letter + 1, F.length(word)))
        return F.struct(at.alias("at"), F.concat_ws(
            " ", F.slice(words, F.lit(1), at), F.array(rest), F.slice(words, at + 2, F.size(words))).alias("text"))

    def of_word(word: Column, at: Column) -> Column:
        every = F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda letter: without(word, at, letter))
        return F.when(F.length(word) >= LEAST_LETTERS, every).otherwise(F.slice(every, 1, 0))

    whole = F.array(F.struct(F.lit(-1).alias("at"), F.concat_ws(" ", words).alias("text")))
    return F.array_distinct(F.concat(whole, F.flatten(F.transform(words, of_word))))


def label_counts(name: str, feed: DataFrame) -> DataFrame:
    """Rows of each label in the label columns of a feed, NULL left out."""
    cells = F.array(*(F.struct(F.lit(column).alias("column_name"), F.col(column).alias("label"))
                      for column in LABEL_COLUMNS[name]))
    return feed.select(F.inline(cells)).where("label IS NOT NULL").groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("label_rows")).select(F.lit(name).alias("table_name"), "*")


def label_repairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every misspelt label with the common one that it stands for.

    A label is a misspelling of one that has ``TIMES_COMMONER`` times its rows,
    is no misspelling itself and, apart from outer spaces and the case of A-Z,
    is equal or differs by one character in one word. Of several such labels,
    an equal one comes first, then the one with most rows, then the lowest.

    Labels meet by shared keys, not each with each. A label's status hangs on
    commoner ones only, and a chain of labels, each 20 times as common as the
    one before, is short, so a few passes over the few similar pairs settle all.
    """
    spark, column = persons.sparkSession, ["table_name", "column_name"]
    counts = label_counts("persons", persons).unionByName(label_counts("units", units)) \
        .withColumn("words", F.split(_plain("label"), " ")).withColumn("key", F.explode(_keys("words")))
    folder = fresh_dir(spark, "labels")
    counts.write.parquet(f"{folder}/keys")
    rare = spark.read.parquet(f"{folder}/keys")
    common = rare.select(*column, "key", F.col("label").alias("repaired"), F.col("label_rows").alias("repaired_rows"),
                         F.col("words").alias("repaired_words"))
    same = F.col("words") == F.col("repaired_words")
    word, other = (F.get(name, F.col("key.at")) for name in ("words", "repaired_words"))
    rare.join(common, [*column, "key"]).where(F.col("repaired_rows") >= TIMES_COMMONER * F.col("label_rows")) \
        .where(same | (F.levenshtein(word, other) == 1)) \
        .select(*column, "label", "label_rows", "repaired", "repaired_rows", same.alias("same")).distinct() \
        .write.parquet(f"{folder}/similar")
    similar = spark.read.parquet(f"{folder}/similar")

    misspelt, state, turn = similar.limit(0).select(*column, F.col("label").alias("repaired")), None, 0
    while True:
        found = similar.join(misspelt, [*column, "repaired"], "left_anti")
        found.write.parquet(f"{folder}/found-{turn}")
        found = spark.read.parquet(f"{folder}/found-{turn}")
        misspelt = found.select(*column, F.col("label").alias("repaired")).distinct()
        now = misspelt.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*misspelt.columns).cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, turn = now, turn + 1
    best = F.min(F.struct(~F.col("same"), -F.col("repaired_rows"), F.col("repaired").alias("repaired")))
    return found.groupBy(*column, "label", "label_rows").agg(best.alias("best")).select(
        *column, "label", "best.repaired", "label_rows")
