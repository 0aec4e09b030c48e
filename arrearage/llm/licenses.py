"""Licence notices in documents, found paragraph by paragraph.

A logistic regression over words and word pairs assigns each paragraph to a licence family,
to the unknown licences, or to none.  It is trained on the families' own notices, whole and in
part, and on those of some other licences, against paragraphs of the corpus.  Two limits are
calibrated on what was kept out of training: how likely a notice must be, on corpus
paragraphs, and how sure its family, on notices of further licences.  A family counts once a
notice of its own is also the closest, and words that no other licence uses are there;
otherwise the licence is unknown.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearage.llm.stored import stored

BACKGROUND_PARAGRAPHS = 4_000
FEATURES = 1 << 14
LEAST_SIMILARITY = 0.6
FALSE_ALARMS = 0.001

# The notices by which each licence family is announced.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"),
    "CC BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "CC BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "CC BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version."),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version."),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "MPL": (
        "Released under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "EPL": (
        "Released under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    "Unlicense": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain."),
}
# Notices of other licences.  The first ones teach what an unknown licence looks like.
OTHER_NOTICES = (
    "Licensed under the Artistic License 2.0.",
    "Released under the zlib License.",
    "This work is licensed under the SIL Open Font License, Version 1.1.",
    "Released under the PostgreSQL License.",
    "Licensed under the Open Software License, version 3.0.",
    "Use of this software is governed by the Business Source License.",
    "This work is licensed under the Free Art License 1.3.",
    "This program is made available under the terms of the Common Public License 1.0.",
)
# These set how sure the classifier must be of a family.
HELD_OUT_NOTICES = (
    "Licensed under the European Union Public Licence, version 1.2.",
    "Released under the Academic Free License, version 3.0.",
    "Released under the Boost Software License, Version 1.0.",
    "This work is licensed under the Open Data Commons Attribution License.",
    "Licensed under the Common Development and Distribution License, version 1.1.",
    "This work is licensed under the Microsoft Public License.",
    "Released under the Python Software Foundation License.",
    "This work is licensed under the GNU Free Documentation License, version 1.3.",
)
UNKNOWN = "unknown"
FAMILIES = ("", UNKNOWN, *NOTICES)


@dataclass
class LicenseModel:
    """A fitted classifier, the probability from which a paragraph counts as a notice, and the
    share of it from which a family counts as known."""

    classifier: LogisticRegressionModel
    least: float
    sure: float


def terms(text: Column) -> Column:
    """The distinct words and word pairs of a text, in lower case."""
    def with_pairs(words: Column) -> Column:
        following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
        pairs = F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b))
        return F.array_distinct(F.concat(words, pairs))

    # As the one element of an array, the words are taken from the text once, not at every use.
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.get(F.transform(F.array(words), with_pairs), F.lit(0))


def _names_licence(text: Column) -> Column:
    return text.rlike("(?i)licen[sc]e")


def _features(paragraphs: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(paragraphs)


def _notice_rows(spark: SparkSession) -> DataFrame:
    """Every notice whole, and without some of its first or last words."""
    rows = []
    for label, family in enumerate(FAMILIES):
        for notice in {UNKNOWN: OTHER_NOTICES, **NOTICES}.get(family, ()):
            words = notice.split()
            spare = len(words) // 3
            rows += [(" ".join(words[first : len(words) - last]), float(label))
                     for first in range(spare + 1) for last in range(spare + 1 - first)]
    return spark.createDataFrame(rows, "paragraph string, label double")


def _paragraphs(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.posexplode(
        F.split(text_column, "\n")).alias("paragraph_no", "paragraph")).where(F.trim("paragraph") != "")


def train(documents: DataFrame, text_column: str = "text") -> LicenseModel:
    """Fit on the notices and at most ``BACKGROUND_PARAGRAPHS`` documents' paragraphs.

    The documents are taken by a hash of their text; paragraphs that name a licence are
    left out of the background.
    """
    spark = documents.sparkSession
    hashed = documents.select(F.lit(0).alias("doc_id"), F.col(text_column).alias("text")).where("text <> ''").withColumn(
        "hash", F.xxhash64("text"))
    # Hashes alone are ranked, so only the texts chosen are moved.
    last = hashed.select("hash").distinct().orderBy("hash").limit(BACKGROUND_PARAGRAPHS).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"])
    background = _paragraphs(sample, "doc_id", "text").where(~_names_licence(F.col("paragraph"))).select(
        "paragraph", F.lit(0.0).alias("label"), (F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0).alias("held_out"))
    background = background.dropDuplicates(["paragraph"]).orderBy(F.xxhash64("paragraph")).limit(BACKGROUND_PARAGRAPHS)
    rows = _features(background.unionByName(_notice_rows(spark).withColumn("held_out", F.lit(False)))
                     .withColumn("terms", terms(F.col("paragraph")))).select("features", "label", "held_out").cache()
    classifier = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial").fit(rows.where("not held_out"))
    alarms = classifier.transform(rows.where("held_out")).select(
        (1 - vector_to_array("probability")[0]).alias("notice")).agg(F.percentile("notice", 1 - FALSE_ALARMS)).first()[0]
    rows.unpersist()
    others = spark.createDataFrame([(x,) for x in HELD_OUT_NOTICES], "paragraph string").withColumn("terms", terms(F.col("paragraph")))
    chance = vector_to_array("probability")
    sure = classifier.transform(_features(others)).agg(F.max(F.array_max(F.slice(chance, 3, len(NOTICES))) / (1 - chance[0]))).first()[0]
    return LicenseModel(classifier, max(0.5, alarms or 0.0), sure)


def find_notices(documents: DataFrame, model: LicenseModel | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row for each paragraph (line) of ``documents`` that is a licence notice.

    Columns: ``doc_id``, ``paragraph_no`` from 0, ``family``, ``probability``,
    ``similarity`` to the closest notice known, and the ``paragraph``.  The family is
    ``unknown`` where the text names a licence that is none of ``NOTICES``.  Null and blank
    texts have none; repeated rows and repeated notices are all reported.
    """
    spark = documents.sparkSession
    model = model or train(documents, text_column)
    named = [*NOTICES.items(), (UNKNOWN, OTHER_NOTICES + HELD_OUT_NOTICES)]
    rows = spark.createDataFrame([(place, x) for place, (_, notices) in enumerate(named) for x in notices], "place int, notice string")
    known: list[list[list[str]]] = [[] for _ in named]
    for row in rows.select("place", terms(F.col("notice")).alias("terms")).collect():
        known[row.place].append(row.terms)
    families_with = Counter(term for family in known for term in set().union(*family))
    known.pop()
    notices = F.array(*[F.array(*[F.array(*map(F.lit, x)) for x in family]) for family in known])
    own_terms = [sorted(t for t in set().union(*family) if families_with[t] == 1) for family in known]
    marks = F.array(*[F.array(*map(F.lit, family)) for family in own_terms])
    chance = vector_to_array("chances")
    paragraphs = _paragraphs(documents, id_column, text_column).withColumn("terms", terms(F.col("paragraph")))
    # Stored with their terms, so that only likely notices are compared with the known ones: within one
    # plan Spark may compare every paragraph first, and take its terms anew for each known notice.
    judged = stored(model.classifier.setProbabilityCol("chances").transform(_features(paragraphs)).where(
        1 - chance[0] >= model.least).select(
        "doc_id", F.col("paragraph_no").cast("int").alias("paragraph_no"), "paragraph", "terms",
        chance.alias("chances"), F.col("prediction").cast("int").alias("label")), "licence-notices").where("label > 0")

    def closest(family: Column) -> Column:
        """Shared terms by those of the shorter text, and a little by those of the longer one."""
        shared = F.transform(family, lambda notice: F.struct(
            F.size(F.array_intersect("terms", notice)).alias("shared"), F.size(notice).alias("size")))
        return F.array_max(F.transform(shared, lambda x: F.struct(
            (x["shared"] / F.greatest(F.least(F.size("terms"), x["size"]), F.lit(1))).alias("similarity"),
            (x["shared"] / F.greatest(F.size("terms"), x["size"])).alias("overlap"))))

    judged = judged.withColumn("closest", F.transform(notices, closest))
    own = F.get("closest", F.col("label") - 2)
    is_known = (F.col("label") > 1) & (F.get("chances", F.col("label")) / (1 - F.col("chances")[0]) > model.sure) & (
        own == F.array_max("closest")) & (own["similarity"] >= LEAST_SIMILARITY) & F.arrays_overlap("terms", F.get(marks, F.col("label") - 2))
    family = F.when(is_known, F.get(F.array(*map(F.lit, FAMILIES)), F.col("label"))).otherwise(UNKNOWN)
    return (judged.withColumn("family", family).where((F.col("family") != UNKNOWN) | _names_licence(F.col("paragraph")))
            .select("doc_id", "paragraph_no", "family", F.when(F.col("family") == UNKNOWN, 1 - F.col("chances")[0]).otherwise(
                F.get("chances", F.col("label"))).alias("probability"), F.array_max("closest")["similarity"].alias("similarity"), "paragraph"))
