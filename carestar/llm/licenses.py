"""Licences of files: TF-IDF cosine to templates, then inheritance down the folders.

Templates are notices, from one line to the headers and short licences that
source files carry, and the full texts of long licences.  Every run of
neighbouring lines, up to the length of the longest notice, is compared with
the notices, so line breaks don't matter.  A licence file (LICENSE, COPYING,
NOTICE and the like) is also compared as a whole with the full texts, which
come before any notice in it, as long licences quote some.  A file without a
licence takes that of the nearest folder above it that has a licence file.

Words weigh by how few files hold them.  A text can only be close to a
template if it holds one of the template's rarest words, and a run that
begins or ends with a line of foreign words is no closer than without it; both
are set aside first, which prunes work, never a match.
"""

from __future__ import annotations

import math
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.benchmark_leaks import words_of
from carestar.llm.tables import saved, text_or_empty



def _text(name: str) -> tuple[str, str]:
    return name, (package_files("carestar.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")


def _gnu_header(name: str, version: str, later: bool) -> str:
    """The notice that the GNU licences ask for at the top of each source file."""
    which = f"either version {version} of the License, or (at your option) any later version." if later else f"version {version} of the License."
    what = "library" if name.startswith("Lesser") else "program"
    return f"""This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation, {which}
This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this {what}. If not, see <https://www.gnu.org/licenses/>."""


#: Notices by SPDX identifier: short forms, file headers, and licences short enough to stand in source files.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright under CC0 1.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((f"{short}-{version}-{'or-later' if later else 'only'}", _gnu_header(name, version.removesuffix(".0"), later))
      for short, name, version in [("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
                                   ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0")]
      for later in (False, True)),
    *map(_text, ["MIT", "BSD-2-Clause", "BSD-3-Clause"]),
]
#: Long licences by SPDX identifier, as licence files hold them.
FULL_TEXTS = [*map(_text, ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"])]
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)([._-][^/]*)?$"


def _weights(count: int, found: dict[str, int], words: set[str]) -> dict[str, float]:
    return {w: math.log((1 + count) / (1 + found.get(w, 0))) + 1 for w in words}


def _telling(terms: dict[str, float], threshold: float, found: dict[str, int]) -> list[str]:
    """The rarest words of a unit vector, as many as needed: without all of them a cosine stays below ``threshold``."""
    left, out = 1.0, []
    for word, weight in sorted(terms.items(), key=lambda x: (found.get(x[0], 0), -x[1], x[0])):
        if left < threshold * threshold - 1e-9:
            break
        out.append(word)
        left -= weight * weight
    return out


def _holds(words: Column, some: set[str]) -> Column:
    return F.exists(words, lambda w: w.isin(sorted(some)))


def _blocks(lines: Column, longest: int) -> Column:
    """The lines in overlapping blocks: ``longest`` lines that runs start from, and as many after them."""
    return F.transform(F.sequence(F.lit(0), ((F.size(lines) - 1) / longest).cast("int")),
                       lambda k: F.slice(lines, k * longest + 1, 2 * longest))


def _runs(lines: Column, longest: int, first: set[str]) -> Column:
    """From each line of a block that holds a word of ``first``, as many lines as it takes to reach ``longest`` words; no line is empty."""
    def from_line(at: Column) -> Column:
        after = F.slice(lines, at, longest)
        reach = F.aggregate(after, F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")), lambda so_far, x: F.when(
            so_far["words"] < longest, F.struct((so_far["words"] + F.size(x)).alias("words"), (so_far["lines"] + 1).alias("lines"))
        ).otherwise(so_far))
        return F.slice(after, 1, reach["lines"])

    starts = F.sequence(F.lit(1), F.least(F.size(lines), F.lit(longest)))
    return F.transform(F.filter(starts, lambda at: _holds(F.get(lines, at - 1), first)), from_line)


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.75,
                  path_col: str = "path", text_col: str = "text", full_texts: list[tuple[str, str]] = FULL_TEXTS) -> DataFrame:
    """Per row: all columns of ``files`` but the text, ``license``, ``basis``, ``similarity`` and ``license_folder``.

    ``basis`` is ``notice`` (the file's own lines), ``licence file`` (the file
    is one), ``inherited`` or ``none``; ``license_folder`` is the folder that an
    inherited licence comes from.  Of several matches a full text counts before
    a notice, then the most similar, then the first by name.  Files with equal
    paths are one file, for which all their texts speak.  A NULL path has no
    folder; NULL and empty texts have no notice.  ``templates`` and
    ``full_texts`` are fixed lists.
    """
    spark = files.sparkSession
    given = [(name, text, False) for name, text in templates] + [(name, text, True) for name, text in full_texts]
    split = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(given)], "i int, text string").orderBy("i")
    known = [(name, r[0], full) for (name, _, full), r in zip(given, split.select(words_of(F.col("text"))).collect(), strict=True)]
    vocabulary = sorted({w for _, words, _ in known for w in words})
    longest = max((len(words) for _, words, full in known if not full), default=1)

    rows = files.select(F.col(path_col).alias("path"), text_or_empty(text_col).alias("text"))
    held = saved(rows.select(F.explode(F.array_append(F.array_distinct(words_of(F.col("text"))), "")).alias("word"))
                 .groupBy("word").agg(F.count("*").alias("files")), "word-files")
    counts = {r["word"]: r["files"] for r in held.where(F.col("word").isin(["", *vocabulary])).collect()}  # one row per template word
    count = counts.pop("", 0)
    weight = _weights(count, counts, {*vocabulary})

    terms, telling = [], {False: set(), True: set()}  # of the templates: number, licence, word, share of the unit vector
    for k, (name, words, full) in enumerate(known):
        raw = {w: words.count(w) * weight[w] for w in set(words)}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        unit = {w: v / norm for w, v in raw.items()}
        terms += [(k, name, full, w, v) for w, v in sorted(unit.items())]
        telling[full] |= {*_telling(unit, threshold, counts)}
    templated = spark.createDataFrame(terms, "template int, license string, full boolean, word string, share double")

    def any_of(words: set[str]) -> Column:
        return F.array(*map(F.lit, sorted(words))).cast("array<string>")

    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    noted = rows.where(F.arrays_overlap(words_of(F.col("text")), any_of(telling[False]))).select("path", is_license.alias("whole"), F.filter(
        F.transform(F.split("text", r"[\r\n]+"), words_of), lambda x: F.size(x) > 0).alias("lines")).where(F.size("lines") > 0)
    of_notices = {w for _, words, full in known if not full for w in words}
    # A long file is searched only around the words that tell a notice, and lines that repeat only once.
    told = F.filter(_blocks(F.col("lines"), longest), lambda block: F.exists(block, lambda x: _holds(x, telling[False])))
    noted = noted.select("path", "whole", F.explode(F.array_distinct(told)).alias("lines"))
    noted = noted.select("path", "whole", F.lit(False).alias("full"), F.explode(_runs(F.col("lines"), longest, of_notices)).alias("lines"))
    complete = rows.where(is_license).select("path", F.lit(True).alias("whole"), F.lit(True).alias("full"),
                                             F.array(words_of(F.col("text"))).alias("lines"))
    ours = any_of(of_notices)
    close = noted.where(F.arrays_overlap(F.flatten("lines"), any_of(telling[False])))
    close = close.unionByName(complete.where(F.arrays_overlap(F.flatten("lines"), any_of(telling[True]))))
    block = F.sha2(F.concat_ws("\n", F.col("full").cast("string"), F.transform("lines", lambda x: F.array_join(x, " "))), 256)
    close = saved(close.withColumn("block", block), "licence-lines")

    # The same notice stands in many files: each wording is compared once.
    runs = F.when(F.col("full"), F.col("lines")).otherwise(F.transform(F.filter(
        F.sequence(F.lit(1), F.size("lines")), lambda n: F.arrays_overlap(F.get("lines", n - 1), ours)),
        lambda n: F.flatten(F.slice("lines", 1, n))))
    worded = close.dropDuplicates(["block"]).select("block", "full", F.explode(runs).alias("words"))
    worded = worded.where(F.col("full") | F.arrays_overlap("words", any_of(telling[False])))
    worded = saved(worded.withColumn("wording", F.sha2(F.concat_ws(" ", F.col("full").cast("string"), "words"), 256)), "licence-wordings")
    counted = saved(worded.dropDuplicates(["wording"]).select("wording", "full", F.explode("words").alias("word"))
                    .groupBy("wording", "full", "word").agg(F.count("*").alias("times")), "licence-words")
    weights = (held.join(counted.select("word").distinct(), "word")
               .select("word", (F.log((1 + F.lit(count)) / (1 + F.col("files"))) + 1).alias("weight")))
    counted = counted.join(saved(weights, "licence-weights"), "word").select("wording", "full", "word", (F.col("times") * F.col("weight")).alias("weight"))
    norms = counted.groupBy("wording").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    cosines = (counted.join(templated, ["full", "word"]).groupBy("wording", "template", "license")
               .agg(F.sum(F.col("weight") * F.col("share")).alias("dot")).join(norms, "wording")
               .select("wording", "license", (F.col("dot") / F.col("norm")).alias("similarity")).where(F.col("similarity") >= threshold))
    best = F.min(F.struct((~F.col("full")).alias("part"), (-F.round("similarity", 9)).alias("order"), "license")).alias("best")
    scored = worded.select("block", "full", "wording").join(cosines, "wording").groupBy("block").agg(best).select(
        "block", (-F.col("best.order")).alias("similarity"), "best.license")
    own = saved(close.select("path", "whole", "full", "block").join(scored, "block").groupBy("path").agg(best, F.max("whole").alias("whole"))
                .select("path", F.col("best.license").alias("license"), (-F.col("best.order")).alias("similarity"), "whole"), "licences")

    folder = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    granted = own.where("whole").groupBy(folder.alias("folder")).agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), "license")).alias("best")).select("folder", F.col("best.license").alias("from_folder"))
    # Each folder once, with all folders above it, however many files it holds.
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(names, 1, n), "/").alias("ancestor")))
    folders = rows.where("path is not null").select(folder.alias("folder")).distinct()
    nearest = (folders.select("folder", F.inline(above)).join(granted.withColumnRenamed("folder", "ancestor"), "ancestor")
               .groupBy("folder").agg(F.max(F.struct("depth", "ancestor", "from_folder")).alias("near")))
    others = [c for c in files.columns if c not in (text_col, path_col, "license", "basis", "similarity", "license_folder")]
    listed = files.select(F.col(path_col).alias("path"), *others).withColumn("folder", folder)
    out = listed.join(own, "path", "left").join(nearest, "folder", "left")
    mine, given = F.col("license").isNotNull(), F.col("near").isNotNull()
    return out.select(
        F.col("path").alias(path_col), *others, F.coalesce("license", "near.from_folder").alias("license"),
        F.when(mine & F.col("whole"), "licence file").when(mine, "notice").when(given, "inherited").otherwise("none").alias("basis"),
        "similarity", F.when(~mine, F.col("near.ancestor")).alias("license_folder"))
