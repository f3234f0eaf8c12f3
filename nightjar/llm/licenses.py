"""Licences of files in source trees: notices recognised by TF-IDF cosine, then inherited by path.

Short notices are compared with single lines; standard headers and full licence texts with the
passage of the file that lines up with them, however its lines are broken.  A file's own notice decides.  A file without one takes the licence of the nearest directory above it
that has a licence file.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.tables import stored
from nightjar.session import materialize

# Common notices, one per line, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.\nSPDX-License-Identifier: Apache-2.0",
    "MIT": "Released under the MIT License.\nSPDX-License-Identifier: MIT\n"
           "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.\n"
               "SPDX-License-Identifier: GPL-3.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.\nSPDX-License-Identifier: CC-BY-NC-4.0",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.\nSPDX-License-Identifier: BSD-3-Clause\n"
                    "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\n"
               "SPDX-License-Identifier: MPL-2.0",
}
GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
              "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
# Standard headers of source files.  Full texts are in the folder license_texts.
HEADERS = {
    "GPL-2.0": GNU_HEADER.format("program", "General Public", "2"),
    "GPL-3.0": GNU_HEADER.format("program", "General Public", "3"),
    "LGPL-2.1": GNU_HEADER.format("library", "Lesser General Public", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("library", "Lesser General Public", "3"),
    "AGPL-3.0": GNU_HEADER.format("program", "Affero General Public", "3"),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                  "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([._-].*)?$"


def notice_templates(spark: SparkSession) -> DataFrame:
    """``license``, ``text`` and ``whole``: whether the text is compared as a whole or line by line."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
             for f in resources.files("nightjar.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    rows = [(*n, False) for n in NOTICES.items()] + [(*n, True) for n in [*HEADERS.items(), *sorted(texts)]]
    return spark.createDataFrame(rows, "license string, text string, whole boolean")


def terms(line: Column) -> Column:
    """The lower-case words and numbers of a line."""
    return F.filter(F.split(F.lower(line), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda t: t != "")


def weighted(lines: DataFrame, idf: DataFrame, rarest: float, *keys: str) -> DataFrame:
    """``keys``, ``term`` and ``weight``: the TF-IDF vectors, of length 1, of lines with ``terms``.

    A term that no template has weighs as much as one that no file has.
    """
    counts = lines.select(*keys, F.explode("terms").alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))
    raw = counts.join(idf, "term", "left").withColumn("raw", F.col("tf") * F.coalesce("idf", F.lit(rarest)))
    norms = raw.groupBy(*keys).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, list(keys)).select(*keys, "term", (F.col("raw") / F.col("norm")).alias("weight"))


def telling_terms(vectors: DataFrame, min_similarity: float) -> DataFrame:
    """The heaviest terms of each notice: any line similar enough to it has one of them.

    The terms left out weigh too little together to reach the similarity by themselves.
    """
    lighter = Window.partitionBy("license", "notice").orderBy("weight", "term")
    rest = F.sum(F.col("weight") * F.col("weight")).over(lighter)
    return vectors.withColumn("rest", rest).filter(F.col("rest") >= min_similarity ** 2 - 1e-9).select("term").distinct()


def word_triples(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``at`` and ``triple``: the hash of the three words from each place in ``terms``."""
    words, n = F.col("terms"), F.size("terms")
    three = F.arrays_zip(words, F.slice(words, F.lit(2), n), F.slice(words, F.lit(3), n))
    return texts.select(*keys, F.posexplode(three).alias("at", "three")).select(*keys, "at", F.hash("three").alias("triple"))


def aligned_passages(files: DataFrame, passages: DataFrame, min_share: float = 0.25) -> DataFrame:
    """``path``, ``passage`` and ``terms``: the part of a file that lines up with a passage, of the same length.

    Parts are taken where most of the common word triples agree, if the file has at least
    ``min_share`` as many of them as the passage has words.
    """
    known = stored(word_triples(passages, "passage", "size").groupBy("passage", "size", "triple").agg(
        F.min("at").alias("place")).coalesce(1), "passage-triples")
    words = files.select("path", terms(F.col("text")).alias("terms"))
    found = word_triples(words, "path").join(known, "triple").groupBy("path", "passage", "size").agg(
        F.count("*").alias("common"), F.mode(F.col("at") - F.col("place"), True).alias("start"))
    likely = stored(found.filter(F.col("common") >= min_share * F.col("size")).drop("common"), "likely-passages")
    return words.join(likely, "path").select(
        "path", "passage", F.slice("terms", F.greatest("start", F.lit(0)) + 1, F.col("size")).alias("terms"))


def own_licenses(files: DataFrame, templates: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of the files (``path``, ``text``) that hold a notice.

    A file is compared line by line with every line of the short templates, and where it lines up with
    a ``whole`` one, with all of that; the most similar counts.  Terms weigh by how few of the files
    have them.
    """
    passages = materialize(templates.filter("whole").select(
        "license", F.xxhash64("license", "text").alias("passage"), terms(F.col("text")).alias("terms")).withColumn(
        "size", F.size("terms")))
    notices = templates.filter("not whole").select("license", F.explode(F.split("text", "\n")).alias("notice")).select(
        "license", "notice", terms(F.col("notice")).alias("terms")).filter(F.size("terms") > 0)
    words_of = lambda texts, short: texts.select(F.explode("terms").alias("term"), F.lit(short).alias("short"))
    known = stored(words_of(notices, True).union(words_of(passages, False)).groupBy("term").agg(
        F.max("short").alias("short")), "notice-terms")
    n = files.count()
    found = files.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).join(known, "term")
    counts = found.groupBy("term").agg(F.count("*").alias("files"))
    weights = materialize(known.join(counts, "term", "left").select(
        "term", "short", (F.log((n + 1) / (F.coalesce("files", F.lit(0)) + 1)) + 1).alias("idf")))
    idf = weights.filter("short").drop("short")
    rarest = math.log(n + 1) + 1
    vectors = materialize(weighted(notices, idf, rarest, "license", "notice"))

    lines = files.select("path", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    words = lines.select("path", "line", terms(F.col("text")).alias("terms"))
    marked = words.select("path", "line", "terms", F.explode(F.array_distinct("terms")).alias("term")).join(
        stored(telling_terms(vectors, min_similarity), "telling-terms"), "term")
    candidates = materialize(marked.groupBy("path", "line").agg(F.first("terms").alias("terms")))
    products = weighted(candidates, idf, rarest, "path", "line").join(vectors.withColumnRenamed("weight", "other"), "term")
    similar = products.groupBy("path", "line", "license", "notice").agg(
        F.sum(F.col("weight") * F.col("other")).alias("similarity")).filter(F.col("similarity") >= min_similarity)
    whole = lambda texts, *keys: weighted(texts, weights.drop("short"), rarest, "passage", *keys)
    templates_whole = whole(passages, "license").withColumnRenamed("weight", "other")
    agreeing = whole(aligned_passages(files, passages), "path").join(templates_whole, ["passage", "term"]).groupBy(
        "path", "license", "passage").agg(F.sum(F.col("weight") * F.col("other")).alias("similarity")).filter(
        F.col("similarity") >= min_similarity)
    similar = similar.select("path", "license", "similarity").union(agreeing.select("path", "license", "similarity"))
    best = F.max(F.struct("similarity", "license"))
    return similar.groupBy("path").agg(best.alias("best")).select("path", "best.license", "best.similarity")


def directory(path: Column) -> Column:
    """The directory of a path, empty at the top."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def inherited_licenses(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """``directory``, ``license`` and ``license_path`` from the nearest of ``licensed`` at or above it."""
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("at")))
    nearest = F.max(F.struct("depth", "license", "license_path"))
    return (directories.select("directory", F.explode(above).alias("up")).select("directory", "up.depth", "up.at")
            .join(licensed, "at").groupBy("directory").agg(nearest.alias("found"))
            .select("directory", "found.license", "found.license_path"))


def scan_licenses(files: DataFrame, templates: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``path``, ``license``, ``similarity`` and ``license_path`` of every file (``path``, ``text``).

    ``license_path`` is the file that holds the notice: the file itself, or the licence file of the
    nearest directory above it; then ``similarity`` is null.  All three are null if there is none.
    Of several licence files in a directory the most similar counts, then the last by name.  Paths
    are expected to be unique; a row without path has no licence.  Null texts hold no notice.
    """
    own = materialize(own_licenses(files.select("path", "text"), templates, min_similarity))
    name = F.element_at(F.split("path", "/"), -1)
    licensed = own.filter(name.rlike(LICENSE_FILE)).groupBy(directory(F.col("path")).alias("at")).agg(
        F.max(F.struct("similarity", "path", "license")).alias("best")).select(
        "at", "best.license", F.col("best.path").alias("license_path"))
    placed = files.select("path", directory(F.col("path")).alias("directory"))
    inherited = inherited_licenses(placed.select("directory").distinct(), licensed).withColumnsRenamed(
        {"license": "above", "license_path": "above_path"})
    return placed.join(own, "path", "left").join(inherited, "directory", "left").select(
        "path", F.coalesce("license", "above").alias("license"), "similarity",
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("above_path")).alias("license_path"))
