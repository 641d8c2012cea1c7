"""Find the licence of every file in a source tree.

A file's own statement comes first: an SPDX tag, or the title that a licence
file begins with. Next come blocks of text, compared with full licence texts and standard
file headers by the cosine of their TF-IDF vectors: the whole of a licence file
and, in any file, runs of paragraphs in the comment it opens with. Then
come titles that begin a later line of a licence file. Last, each line is compared with one-sentence notices in the same way. Files without
any of these take the licence of the nearest directory above them that has a
licence file.

Everything here is built-in Spark SQL.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from crashlens.llm.components import staged

#: SPDX identifiers and the notices that usually stand in file headers.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
]
#: How licence files begin. Longer titles come before those they begin with.
TITLES = [
    ("AGPL-3.0", "GNU Affero General Public License Version 3"),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-3-Clause", "BSD 3-Clause"),
    ("CC-BY-4.0", "Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU General Public License Version 2"),
    ("GPL-3.0", "GNU General Public License Version 3"),
    ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this program; if not, {address}"""
_GNU_ADDRESSES = ["see <https://www.gnu.org/licenses/>.", "write to the Free Software Foundation, Inc., 51 Franklin "
                  "Street, Fifth Floor, Boston, MA 02110-1301 USA."]
#: Standard headers of licences whose full text is too long for one.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((license, _GNU.format(name=name, version=version, address=address)) for license, name, version in [
        ("AGPL-3.0", "Affero General Public License", "3"), ("GPL-2.0", "General Public License", "2"),
        ("GPL-3.0", "General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3")] for address in _GNU_ADDRESSES),
]
TERM = r"[a-z0-9]+(?:[.+-][a-z0-9]+)*"
#: Names of files whose licence holds for their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*([(]?[A-Za-z0-9][A-Za-z0-9.+-]*(?:[ \t()]+[A-Za-z0-9][A-Za-z0-9.+-]*)*[)]?)"
#: The comments that a file begins with, in the usual languages.
OPENING = (r"\A(?:\s*+(?:<\?.*|/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\(\*[\s\S]*?\*\)|"
           r"""[\"]{3}[\s\S]*?[\"]{3}|'{3}[\s\S]*?'{3}"""
           r"|(?://|#|;|--|%|dnl\b|(?i:rem)\b).*))*+")
#: Lines that name the owner, who differs from file to file.
OWNER_LINE = r"(?im)^[^A-Za-z0-9©(\u0080-\uFFFF\r\n]*+\(?(?:copyright\s*(?:\(c\)|©|\d|<|\[|by\b|the\b)|\(c\)\s|©).*$"
PARAGRAPH_END = r"\n(?:[^A-Za-z0-9\n]*+\n)++"
#: Runs of up to this many paragraphs are compared at every place, longer ones at places in proportion to their length.
SHORT_RUN = 8
#: What stands between the words of a title.
_GAP = r"[^\p{L}\p{N}]++"
#: Least cosine at which a text counts as a notice or licence.
LEAST_COSINE = 0.7


def license_texts() -> list[tuple[str, str]]:
    """The full texts of common licences, by SPDX identifier."""
    folder = Path(__file__).with_name("license_texts")
    return [(path.stem, re.sub(OWNER_LINE, "", path.read_text("utf-8"))) for path in sorted(folder.glob("*.txt"))]


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"), F.lit(1))


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table that is part of the query itself."""
    names = [field.split(":")[0] for field in schema.split(",")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def _term_weights(files: DataFrame, text: str, vocabulary: list[str]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of each known term over all files, and that of a term no file has."""
    known = F.split(F.lit(" ".join(vocabulary)), " ")
    counts = files.select(F.explode(F.array_intersect(_terms(F.col(text)), known)).alias("term")) \
        .groupBy("term").count().collect()  # a row for each known term at most
    total = files.count()
    found = {row["term"]: row["count"] for row in counts}
    rarest = math.log(total + 1) + 1
    return {term: rarest - math.log(found.get(term, 0) + 1) for term in vocabulary}, rarest


def _needed_terms(notices: list[tuple[str, str]], weights: dict[str, float]) -> list[str]:
    """Terms of which a text must have one to come near any notice.

    The cosine with a notice is at most the length of the notice's part that
    the text shares, over the notice's own length. So its lightest terms can be
    left out, as long as they stay below the bound together.
    """
    needed = set()
    for _, notice in notices:
        terms = Counter(re.findall(TERM, notice.lower()))
        squares = sorted(((count * weights[term]) ** 2, term) for term, count in terms.items())
        total, light = sum(square for square, _ in squares), 0.0
        for square, term in squares:
            light += square
            if light >= (LEAST_COSINE**2 - 1e-9) * total:
                needed.add(term)
    return sorted(needed)


def _vectors(pieces: DataFrame, keys: list[str], weights: DataFrame, rarest: float) -> DataFrame:
    """TF-IDF weight of each term of each piece of text, and the piece's length."""
    each = pieces.select(*keys, F.explode(_terms(F.col("piece"))).alias("term")).groupBy(*keys, "term").count()
    weighted = each.join(F.broadcast(weights), "term", "left").withColumn(
        "weight", F.col("count") * F.coalesce("idf", F.lit(rarest)))
    return weighted.withColumn("length", F.sqrt(F.sum(F.col("weight") ** 2).over(W.partitionBy(*keys))))


def _near(files: DataFrame, pieces: Column, notices: list[tuple[str, str]], weights: dict[str, float],
          rarest: float) -> DataFrame:
    """``path``, ``license`` and ``score`` for each notice that comes near one of the file's pieces of text."""
    spark = files.sparkSession
    pattern = r"(?i)\b(?:" + "|".join(map(re.escape, _needed_terms(notices, weights))) + r")\b"
    likely = F.filter(pieces, lambda piece: piece.rlike(pattern))
    found = files.select("path", F.explode(F.array_distinct(likely)).alias("piece")) \
        .withColumn("piece_id", F.xxhash64("piece"))
    idf = _table(spark, list(weights.items()), "term:string,idf:double")
    known = _table(spark, [(n, *notice) for n, notice in enumerate(notices)], "notice:int,license:string,piece:string")
    left = _vectors(found, ["path", "piece_id"], idf, rarest)
    right = _vectors(known, ["notice", "license"], idf, rarest).select(
        "notice", "license", "term", F.col("weight").alias("other"), F.col("length").alias("other_length"))
    score = F.sum(F.col("weight") * F.col("other")) / (F.first("length") * F.first("other_length"))
    near = left.join(F.broadcast(right), "term").groupBy("path", "piece_id", "notice", "license").agg(
        F.round(score, 12).alias("score")).where(F.col("score") >= LEAST_COSINE)
    return near.groupBy("path", "license").agg(F.max("score").alias("score"))


def _is_license_file() -> Column:
    return F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE)


def _tag(text: Column) -> Column:
    """The licence that an SPDX tag names, else null."""
    tag = F.trim(F.regexp_extract(text, SPDX_TAG, 1))
    return F.when(tag != "", tag)


def _title(text: Column, start: str) -> Column:
    """The licence named by the first title after ``start`` in a licence file, else null."""
    titles = {" ".join(re.findall("[a-z0-9]+", title.lower())): license for license, title in TITLES}
    choice = "|".join(title.replace(" ", _GAP) for title in titles)
    pattern = (rf"(?im){start}(?:the{_GAP}|creative{_GAP}commons{_GAP})?+({choice})"
               r"(?![\p{L}\p{N}]|[.+-][\p{L}\p{N}])")
    found = F.trim(F.regexp_replace(F.lower(F.regexp_extract(text, pattern, 1)), "[^a-z0-9]+", " "))
    return F.when(_is_license_file(), F.coalesce(*(F.when(found == title, license) for title, license in titles.items())))


def _runs(parts: Column) -> Column:
    """Runs of neighbouring paragraphs, such that each run in the text nearly fills one of them.

    All short runs are there. Longer ones have lengths of 16, 24, 32, 48 and so
    on, up to the whole text, and begin every eighth of their length. So the
    text in all runs grows little faster than the text itself.
    """
    count = F.size(parts)

    def at(starts: Column, size: Column) -> Column:
        return F.transform(starts, lambda first: F.array_join(F.slice(parts, first, size), "\n"))

    short = F.transform(F.sequence(F.lit(1), F.least(F.lit(SHORT_RUN), count)), lambda size: at(
        F.sequence(F.lit(1), count - size + 1), size))
    doublings = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.log2(count / 16)).cast("int")))
    sizes = F.flatten(F.transform(doublings, lambda n: F.array(
        *((F.lit(size) * F.pow(F.lit(2), n)).cast("int") for size in (16, 24)))))
    long = F.transform(sizes, lambda size: at(F.sequence(
        F.lit(1), F.greatest(F.lit(1), count - size + (size / 8).cast("int")), (size / 8).cast("int")), size))
    return F.flatten(F.when(count > SHORT_RUN, F.concat(short, long)).otherwise(short))


def _blocks(text: Column) -> Column:
    """The whole of a licence file, and the runs of paragraphs in the comment that a file opens with."""
    runs = _runs(F.split(F.regexp_replace(F.regexp_extract(text, OPENING, 0), OWNER_LINE, ""), PARAGRAPH_END))
    return F.when(_is_license_file(), F.concat(runs, F.array(F.regexp_replace(text, OWNER_LINE, "")))).otherwise(runs)


def own_licenses(files: DataFrame, path: str = "path", text: str = "text",
                 notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence that each file states itself.

    An SPDX tag or leading title goes before a block of licence text, that before
    a title further down, and that before a single line. Returns ``path``, ``license`` and ``score`` (the cosine; one
    for tags and titles) for the files that have one. Of equally near notices
    the first name in code-point order wins.
    """
    notices = notices or NOTICES
    blocks = [*notices, *HEADERS, *license_texts()]
    vocabulary = sorted({term for _, notice in blocks for term in re.findall(TERM, notice.lower())})
    weights, rarest = _term_weights(files, text, vocabulary)
    files = files.select(F.col(path).alias("path"), F.col(text).alias("text")).where("path IS NOT NULL AND text IS NOT NULL")

    def stated(license: Column) -> DataFrame:
        return files.select("path", license.alias("license"), F.lit(1.0).alias("score")).where("license IS NOT NULL")

    levels = [stated(F.coalesce(_tag(F.col("text")), _title(F.col("text"), r"\A[^\p{L}\p{N}]*+"))),
              _near(files, _blocks(F.col("text")), blocks, weights, rarest),
              stated(_title(F.col("text"), r"^[^\p{L}\p{N}\r\n]*+")),
              _near(files, F.split("text", r"\R"), notices, weights, rarest)]
    found = reduce(DataFrame.unionByName, (table.withColumn("level", F.lit(n)) for n, table in enumerate(levels)))
    return found.groupBy("path").agg(
        F.min(F.struct("level", (-F.col("score")).alias("away"), F.col("license"))).alias("best")).select(
        "path", "best.license", (-F.col("best.away")).alias("score"))


def _directory(path: Column) -> Column:
    """The part before the last slash; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text",
                  notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence of every file.

    Returns ``path``, ``license``, ``score`` and ``origin``: ``notice`` for a
    file that states its licence, ``directory`` for one that takes it from the
    licence file of its directory or the nearest above, else ``none`` with a
    null licence. A row for each distinct path; rows without a path are left
    out. Of several licence files in a directory the surest counts.
    """
    spark = files.sparkSession
    own = staged(spark, own_licenses(files, path, text, notices), "licenses")
    paths = files.select(F.col(path).alias("path")).where("path IS NOT NULL").distinct() \
        .withColumn("directory", _directory(F.col("path")))
    granted = own.where(_is_license_file()).withColumn("above", _directory(F.col("path"))).groupBy("above").agg(
        F.min(F.struct((-F.col("score")).alias("away"), F.col("license"))).alias("best"))
    # Each distinct directory looks upwards once, whatever the number of its files.
    parts = F.split("directory", "/")
    levels = F.when(F.col("directory") == "", F.array(F.lit(""))).otherwise(F.concat(
        F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(
            F.slice(parts, F.lit(1), n), "/"))))
    above = paths.select("directory").distinct().select("directory", F.explode(levels).alias("above"))
    nearest = above.join(granted, "above").groupBy("directory").agg(
        F.max(F.struct(F.length("above").alias("depth"), "best")).alias("near"))
    found = paths.join(own, "path", "left").join(nearest, "directory", "left")
    return found.select(
        "path", F.coalesce("license", "near.best.license").alias("license"),
        F.coalesce("score", -F.col("near.best.away")).alias("score"),
        F.when(F.col("license").isNotNull(), "notice").when(F.col("near").isNotNull(), "directory")
        .otherwise("none").alias("origin"))
