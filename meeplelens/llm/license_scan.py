"""Licence notices in texts, found by likeness to templates.

Every line is normalised to lower-case words and compared with the templates
by the Dice coefficient of their word pairs.  A coefficient of at least ``t``
needs sizes within a factor of ``t / (2 - t)``, and as large a share of the
template's pairs, so most lines and templates drop out before any pairs are
compared.  All work is done by Spark's own functions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_LIKENESS = 0.8

# Usual one-line notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License");'],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def template_pairs(text: str) -> list[str]:
    """Pairs of neighbouring words, normalised as lines are."""
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def telling_words(pairs: list[str], least: float) -> set[str]:
    """Words of which every text with a coefficient of ``least`` or more has at least one.

    Such a text shares so many pairs that it can't do without those that hold
    a chosen word; long words come first, as they are rare elsewhere.
    """
    needed, left, chosen = least / (2 - least) * len(pairs), [p.split() for p in pairs], set()
    for word in sorted({w for p in left for w in p}, key=lambda w: (-len(w), w)):
        if len(left) < needed:
            break
        chosen.add(word)
        left = [p for p in left if word not in p]
    return chosen


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = MIN_LIKENESS) -> DataFrame:
    """One row for every line of ``docs(doc_id, text)`` that is like a template.

    Columns: doc_id, line (from 0), license (of the most alike template; of
    equals the last in alphabetical order), likeness and notice (the line
    as written).  A pair that a line repeats counts once as shared, but each
    time for the line's size.  Null and empty texts have no notices; repeated
    rows are reported each time.
    """
    known = [(name, pairs) for name, texts in templates.items() for pairs in map(template_pairs, texts) if pairs]
    if not known:
        raise ValueError("no template has two words")
    ratio = least / (2 - least)
    sizes = [len(pairs) for _, pairs in known]
    candidates = F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(len(pairs)).alias("n"), F.lit(pairs).alias("pairs"))
        for name, pairs in known
    ))
    telling = sorted(set().union(*(telling_words(pairs, least) for _, pairs in known)))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "notice"))
    words = lines.withColumn(
        "words", F.split(F.trim(F.regexp_replace(F.lower("notice"), "[^a-z0-9]+", " ")), " ")
    ).withColumn("n", F.size("words") - 1).where(
        F.col("n").between(max(1, min(sizes) * ratio), max(sizes) / ratio) & F.arrays_overlap("words", F.lit(telling))
    )
    pairs = F.zip_with(F.slice("words", 1, F.col("n")), F.slice("words", 2, F.col("n")),
                       lambda a, b: F.concat_ws(" ", a, b))
    alike = F.transform(
        F.filter(candidates, lambda t: t["n"].between(F.col("n") * ratio, F.col("n") / ratio)),
        lambda t: F.struct(
            (2 * F.size(F.array_intersect(F.col("pairs"), t["pairs"])) / (F.col("n") + t["n"])).alias("likeness"),
            t["license"].alias("license"),
        ),
    )
    return words.withColumn("pairs", pairs).withColumn("best", F.array_max(alike)).where(
        F.col("best.likeness") >= least
    ).select("doc_id", "line", "best.license", "best.likeness", "notice")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
