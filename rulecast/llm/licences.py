"""Licence scans: which licence a file states, or inherits from the directories above it.

Statements are the lines of a text that speak of licences; of licence files, the whole text
is one more. Their words, weighted by rarity among licences (TF-IDF), are compared by cosine
with licence templates: short notices and full licence texts. A file that states nothing has
the licence of the licence file in the nearest directory above.

Vectors are rows of (text, word, weight), so everything is a join or an aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulecast.sources.intermediate import stored

#: Short standard notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under the Creative Commons Attribution 4.0 International License, CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under the Creative Commons Attribution NonCommercial 4.0 License, CC BY-NC 4.0",
    "GPL-3.0-only": "Licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
_GNU = {"AGPL-3.0-only": ("Affero ", "AGPL", "3"), "GPL-2.0-only": ("", "GPL", "2"), "GPL-3.0-only": ("", "GPL", "3"),
        "LGPL-2.1-only": ("Lesser ", "LGPL", "2.1"), "LGPL-3.0-only": ("Lesser ", "LGPL", "3")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Other ways to state a licence, as pairs of identifier and notice.
NOTICES = (
    ("AGPL-3.0-only", "GNU Affero General Public License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Licensed under Apache-2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0"),
    ("MPL-2.0", "Licensed under MPL-2.0"),
    *((licence, text) for licence, (kind, short, version) in _GNU.items() for text in (
        f"Licensed under the GNU {kind}General Public License, version {version}",
        f"Licensed under {short} {version}", f"Licensed under the {short}v{version}")),
    *((f"CC-{short}-4.0", text) for short, name in _CREATIVE_COMMONS.items() for text in (
        f"Licensed under CC {short} 4.0", f"Creative Commons {name} 4.0 International Public License",
        f"Licensed under a Creative Commons {name} 4.0 International License")),
)
#: Full licence texts, each in a file named by its SPDX identifier.
TEXTS = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
ALL_TEMPLATES = (*TEMPLATES.items(), *NOTICES, *TEXTS.items())
#: A line that may state a licence, and a file whose text is one, or states it.
STATEMENT = r"(?i)licen[sc]e|redistribution and use|public domain"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.(txt|md))?$"
LEAST_COSINE = 0.5
_SENTENCE = r"(?<=[.!?])\s+(?=[A-Z])|\n"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def match_templates(statements: DataFrame, templates: Iterable[tuple[str, str]] = ALL_TEMPLATES,
                    least: float = LEAST_COSINE) -> DataFrame:
    """(statement, licence, cosine): the closest template of each distinct ``statement`` text, if close enough.

    ``templates`` are pairs of identifier and text, any number for a licence. A word is the rarer
    the fewer licences have it in a template, so other statements don't change a match. Words that
    no template has only lengthen a statement's vector. Ties go to the first template.
    """
    spark = statements.sparkSession
    known = spark.createDataFrame([(n, *pair) for n, pair in enumerate(templates)], "template long, licence string, text string")
    texts = stored(statements.select("statement").distinct().withColumn("id", F.monotonically_increasing_id()))
    count = lambda df, key, text: df.select(*key, F.explode(words_of(F.col(text))).alias("word")).groupBy(*key, "word").agg(
        F.count("*").alias("times"))
    found, wanted = stored(count(texts, ["id"], "statement")), stored(count(known, ["template", "licence"], "text"))
    licences = known.select("licence").distinct().count()
    rarity = stored(wanted.groupBy("word").agg(F.log((F.lit(licences) + 1) / F.count_distinct("licence")).alias("rarity")))

    def weighted(df: DataFrame, key: str) -> DataFrame:
        weights = df.join(F.broadcast(rarity), "word", "left").withColumn(
            "weight", F.col("times") * F.coalesce("rarity", F.log(F.lit(licences + 1))))
        length = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
        return weights.join(length, key).withColumn("weight", F.col("weight") / F.col("length")).drop("times", "rarity", "length")

    others = stored(weighted(wanted, "template").withColumnRenamed("weight", "other"))
    cosine = (weighted(found, "id").join(F.broadcast(others), "word")
              .groupBy("id", "template", "licence").agg(F.sum(F.col("weight") * F.col("other")).alias("cosine")))
    first = Window.partitionBy("id").orderBy(F.round("cosine", 9).desc(), "template")
    best = cosine.where(F.col("cosine") >= least).withColumn("place", F.row_number().over(first)).where("place = 1")
    return texts.join(best, "id").select("statement", "licence", "cosine")


def scan_licences(files: DataFrame, templates: Iterable[tuple[str, str]] = ALL_TEMPLATES) -> DataFrame:
    """(path, licence, stated_in, cosine) of every row of ``files`` (``path``, ``text``).

    ``stated_in`` is the file itself or the licence file it inherits from; all three are null if
    no licence applies. Of several statements the closest counts. A null path inherits nothing.
    """
    rows = files.select(F.monotonically_increasing_id().alias("row"), "path", "text")
    whole = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    lines = F.filter(F.split("text", _SENTENCE), lambda line: line.rlike(STATEMENT))
    stated = stored(rows.where(whole | F.col("text").rlike(STATEMENT))
                    .select("row", "path", whole.alias("is_file"), F.explode(F.when(whole, F.array_append(lines, F.col("text"))).otherwise(lines)).alias("statement")))
    best = F.max_by(F.struct("licence", "cosine"), F.struct("cosine", "licence")).alias("best")
    own = stored(stated.join(stored(match_templates(stated, templates)), "statement")
                 .groupBy("row", "path", "is_file").agg(best).select("row", "path", "is_file", "best.*"))
    directory = lambda path: F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    above = stored(own.where("is_file").groupBy(directory(F.col("path")).alias("directory")).agg(
        F.min_by(F.struct("path", "licence", "cosine"), "path").alias("inherited")))
    parts = F.split(directory(F.col("path")), "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (rows.join(own, "row", "left_anti").select("row", F.explode(F.array_distinct(ancestors)).alias("directory"))
                 .join(above, "directory").groupBy("row").agg(F.max_by("inherited", F.length("directory")).alias("inherited")))
    own = own.select("row", F.struct("path", "licence", "cosine").alias("own"))
    chosen = F.coalesce("own", "inherited")
    return (rows.drop("text").join(own, "row", "left").join(inherited, "row", "left")
            .select("path", chosen["licence"].alias("licence"), chosen["path"].alias("stated_in"), chosen["cosine"].alias("cosine")))
