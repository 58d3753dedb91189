"""Recognise licence texts by the digest of their canonical form.

Case, punctuation, copyright lines, the holder's name and equivalent spellings
don't change what a licence says, so they are normalised away before an entire
text is hashed.  The digests are then joined with those of known licences.
"""

from __future__ import annotations

from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.llm.common import stored
from segmart.sources.tables import read_table

# Spellings that count as the same word, each with the one that is kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "colour": "color",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "maximise": "maximize",
    "modelled": "modeled",
    "non commercial": "noncommercial",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# One-line notices that place a text under a licence.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License 2.0",
                   "SPDX-License-Identifier: Apache-2.0"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "SPDX-License-Identifier: GPL-3.0-only"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
}

# Clauses that name the copyright holder: the canonical words before and after the name.
HOLDERS = (
    (" neither the names of ", " nor the names of "),
    (" this software is provided by ", " as is and any express "),
    (" in no event shall ", " or contributors be liable "),
)

# Headings that a licence may have or lack: lines of nothing but these words.
HEADING = r"^(the |mit |expat |isc |bsd |[234] |clause |new |revised |simplified |modified |licen[sc]e )+$"

# Copyright lines: with a sign or a place to fill in, with a year, or with a name in capitals.
RIGHTS = (r"(?im)^[ \t*#/;-]*(?:(?:copyright[ \t:]*(?:\(c\)|[©<\[{])|©)[^\n]*|(?:copyright\b|\(c\))[^\n]*\d{4}[^\n]*"
          r"|(?-i:Copyright [A-Z])[^\n]*|all rights reserved\.?[ \t\r]*)$")


def one_spelling(words: Column) -> Column:
    """Words parted by single spaces, with equivalent spellings made the same."""
    return F.trim(reduce(lambda done, pair: F.replace(done, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")),
                         SPELLINGS.items(), F.concat(F.lit(" "), words, F.lit(" "))))


def canonical_lines(text: Column) -> Column:
    """The lines of the text as lower-case words, without punctuation, copyright lines and empty lines.

    A line that begins with "(c)" and has no year is a copyright line only before
    the first "(b)"; after it, it is the third item of a list.
    """
    low = F.lower(F.regexp_replace(text, RIGHTS, ""))
    head = F.substring_index(low, "(b)", 1)
    low = F.concat(F.regexp_replace(head, r"(?m)^[ \t*#/;-]*\(c\)[^\n]*$", ""), F.substr(low, F.length(head) + 1))
    words = F.regexp_replace(low, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(words, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def joined(lines: Column) -> Column:
    """Canonical form of an entire text from its canonical lines.

    Headings, list marks and the holder's name are left out, but for texts
    under 200 letters: those are notices, where a version number or the word "MIT" is what counts.
    """
    spaced = lambda words: F.concat(F.lit(" "), one_spelling(F.array_join(words, " ")), F.lit(" "))
    words = spaced(F.filter(lines, lambda line: ~F.concat(line, F.lit(" ")).rlike(HEADING)))
    words = F.regexp_replace(words, r"(?<= )[a-z0-9] ", "")
    words = F.regexp_replace(words, " (neither|nor) the names? of(?: (?:its|their|any)(?= contributors ))?(?= )", " $1 the names of")
    whole = reduce(any_holder, HOLDERS, words)
    return F.trim(F.when(F.length(F.array_join(lines, " ")) < 200, spaced(lines)).otherwise(whole))


def any_holder(words: Column, clause: tuple[str, str]) -> Column:
    """The text with the name between the two parts of the clause left out, however long it is."""
    before, after = clause
    parts = F.split(words, before)
    named = lambda part, i: F.when((i > 0) & (F.instr(part, after) > 0), F.substr(part, F.instr(part, after))).otherwise(part)
    return F.array_join(F.transform(parts, named), before)


def canonical(text: Column) -> Column:
    """Canonical form of an entire text; what is left of the line breaks are spaces."""
    return joined(canonical_lines(text))


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)``: the full texts shipped with the package and the one-line notices.

    Further wordings of a licence are files named ``<licence>_<wording>.txt``.
    """
    folder = resources.files("segmart.llm").joinpath("licence_texts")
    full = [(file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")) for file in folder.iterdir() if file.name.endswith(".txt")]
    return spark.createDataFrame(sorted(full) + [(name, text) for name, texts in NOTICES.items() for text in texts],
                                 "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``licence`` and ``notices``.

    ``licence`` is the known licence whose entire text the document is, if any,
    and ``notices`` lists, by name, the licences of which an entire known text
    stands on one line of the document.  NULL and empty texts, and known texts
    without words, match nothing.  All rows stay, repeated ones included;
    columns already named like the new ones are replaced.

    The digests of ``known``, a catalogue of licences, are written first, so
    that Spark knows their size when it picks the join.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digests = stored(known.select(canonical(F.col("text")).alias("form"), "licence").where("form <> ''")
                     .groupBy(F.sha2("form", 256).alias("digest"))
                     .agg(F.min("licence").alias("found")), "licence_digests")
    # Only known texts this short can stand on one line; spellings change a line's length by little.
    longest = known.select(F.coalesce(F.max(F.when(~F.trim("text").contains("\n"), F.length("text"))), F.lit(0))).first()[0]
    lines = F.filter("lines", lambda line: F.length(line) <= 2 * longest)
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), joined(F.col("lines")).alias("form"))),
                     F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), one_spelling(line).alias("form"))))
    hits = (docs.select(F.sha2(text, 256).alias("text_digest_8d1f6c2e"), canonical_lines(text).alias("lines"))
            .select("text_digest_8d1f6c2e", F.inline(units)).select("text_digest_8d1f6c2e", "whole", F.sha2("form", 256).alias("digest"))
            .join(digests, "digest").groupBy("text_digest_8d1f6c2e")
            .agg(F.min(F.when(F.col("whole"), F.col("found"))).alias("licence"),
                 F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("found")))).alias("notices")))
    rest = docs.drop("licence", "notices").withColumn("_text_digest_8d1f6c2e", F.sha2(text, 256))
    return (rest.join(hits, F.col("_text_digest_8d1f6c2e") == F.col("text_digest_8d1f6c2e"), "left").drop("_text_digest_8d1f6c2e", "text_digest_8d1f6c2e")
            .withColumn("notices", F.coalesce("notices", F.array().cast("array<string>"))))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence that each document is the text of, and the licences that its notices name."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return find_licences(docs, known_licences(spark)).select("doc_id", "licence", "notices")
