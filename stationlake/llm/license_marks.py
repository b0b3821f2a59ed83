"""Licence marks in documents: short phrases word for word, and licence notices that may be slightly changed.

Every two consecutive words of a document are joined by their hash to their places in the
templates. Matches of one template whose places differ by the same offset lie on
a diagonal. Diagonals are counted first; those next to each other, as a
missing or added word leaves them, are merged, and a span counts if it holds
enough of the template. A match votes only if its words equal the template's, so a hash
alone never decides. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.llm.tables import read_corpus

#: Label and phrase, found where its words stand consecutively.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Label and the opening words of a licence's usual notice; at most 65 words each.
NOTICES = [
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Neighbouring diagonals at most this many words apart are one span.
DRIFT = 6
PERCENT = 60

_GAPS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def license_words(text: Column) -> Column:
    """The runs of letters, digits and characters beyond ASCII, with A-Z as a-z; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), _CAPITALS + _GAPS, _CAPITALS.lower() + " " * len(_GAPS))
    return F.array_remove(F.split(plain, " "), "")


def _pairs(rows: DataFrame) -> DataFrame:
    """``rows`` with one row for each word but the last of ``words``: its place ``at``, the word, the ``next`` one and the ``hash`` of both."""
    placed = rows.select("*", F.posexplode("words").alias("at", "word")).withColumn("next", F.get("words", F.col("at") + 1))
    return placed.drop("words").where("next IS NOT NULL").withColumn("hash", F.xxhash64("word", "next"))


def _templates(spark: SparkSession) -> DataFrame:
    """One row per two words of each template: ``hash, template, label, phrase, pairs, place, first, second``."""
    rows = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate(PHRASES + NOTICES)]
    texts = spark.createDataFrame(rows, "template int, label string, phrase boolean, text string").withColumn("words", license_words(F.col("text")))
    columns = {"at": "place", "word": "first", "next": "second"}
    return _pairs(texts.withColumn("pairs", F.size("words") - 1).drop("text")).withColumnsRenamed(columns)


def _votes(rows: DataFrame) -> DataFrame:
    """Per document row ``key``, template and offset: a bit for each place of the template that was seen there."""
    found = _pairs(rows).join(F.broadcast(_templates(rows.sparkSession)), "hash").where("word = first AND next = second")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))
    return found.groupBy("key", "template", "label", "phrase", "pairs", (F.col("at") - F.col("place")).alias("offset")).agg(F.bit_or(bit).alias("seen"))


def _spans(votes: DataFrame, percent: int) -> DataFrame:
    share = (F.bit_count("seen") / F.col("pairs")).alias("share")
    phrases = votes.where(F.col("phrase") & (F.bit_count("seen") == F.col("pairs"))).select("key", "label", "phrase", F.col("offset").alias("start"), share)
    order = Window.partitionBy("key", "template").orderBy("offset")
    opens = (F.col("offset") - F.lag("offset").over(order) > DRIFT).cast("int")
    spans = votes.where("NOT phrase").withColumn("opens", F.coalesce(opens, F.lit(0))).withColumn("span", F.sum("opens").over(order))
    merged = spans.groupBy("key", "template", "label", "phrase", "pairs", "span").agg(F.bit_or("seen").alias("seen"), F.greatest(F.min("offset"), F.lit(0)).alias("start"))
    return phrases.unionByName(merged.where(100 * F.bit_count("seen") >= percent * F.col("pairs")).select("key", "label", "phrase", "start", share))


def _keyed(docs: DataFrame) -> DataFrame:
    """``key`` tells document rows apart by id and text, also where an id is null or repeated.

    As a generated column, ``words`` is worked out once, however often it is used.
    """
    text = F.col("text").cast("string")
    return docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text")).alias("key"), F.explode(F.array(license_words(text))).alias("words"))


def license_spans(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every licence mark in ``docs`` (``doc_id``, ``text``): ``doc_id, label, phrase, start, share``.

    ``start`` counts words from 0. ``phrase`` tells exact phrases from notices, of
    which at least ``percent`` of the pairs of words must be present (``share``). Repeated
    rows give their marks once. Null and empty texts have none; other columns are not read.
    """
    return _spans(_votes(_keyed(docs)), percent).select("key.doc_id", "label", "phrase", "start", "share")


def license_labels(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` with its licence labels.

    ``n_words``; of the exact phrases ``n_base`` (places), ``first_word``, ``last_word``
    (smallest and largest start, else null) and ``base_labels``; ``labels`` with those of
    notices too, both sorted and joined by commas; ``score``, the largest share of a
    template found. See :func:`license_spans` for odd rows.
    """
    rows = _keyed(docs)
    place = F.when(F.col("phrase"), F.col("start"))
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    found = _spans(_votes(rows), percent).groupBy("key").agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("share").alias("score"),
    )
    return rows.select("key", F.size("words").cast("long").alias("n_words")).join(found, "key", "left").select(
        "key.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return license_labels(read_corpus(spark, base_dir, "documents"))
