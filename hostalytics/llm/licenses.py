"""License notices in texts, found by diagonal voting with DataFrame functions only.

Every run of ``GRAM`` words of every text is joined by its hash to the places
where the known notices hold the same run. Hits whose distance from the notice's
begin is equal lie on one diagonal and vote for one place. Neighbouring diagonals
are merged, so that a few words may be missing or added, and a place counts when
it covers enough of the notice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Words of a run. A notice has two words at least and, as its runs are counted in the bits of a long, 64 at most.
GRAM, MOST_WORDS = 2, 64
#: Signs between words, once letters are in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A known wording in lower case without punctuation; an ``exact`` one counts only where all its words stand in a row."""

    label: str
    text: str
    exact: bool = False


#: Names of licenses: each place of such a phrase is found.
NAMES = (
    Notice("gpl", "gnu general public license", exact=True),
    Notice("apache", "apache license", exact=True),
    Notice("cc-by", "cc by", exact=True),
    Notice("mit", "mit license", exact=True),
)
#: Opening sentences of common licenses, and names of further ones.
NOTICES = (
    Notice("agpl", "gnu affero general public license", exact=True),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("cc-by", "creative commons attribution", exact=True),
    Notice("cc-by-nc", "cc by nc", exact=True),
    Notice("cc-by-sa", "cc by sa", exact=True),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("lgpl", "gnu lesser general public license", exact=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("mpl", "mozilla public license", exact=True),
    Notice("public-domain", "this is free and unencumbered software released into the public domain"),
)


def words(text: Column) -> Column:
    """Words of a text in lower case; null and empty texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN), "")


def _places(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """One row per run of words of each notice: its bit and the facts of its notice."""
    rows = []
    for number, notice in enumerate(notices):
        own = notice.text.split()
        if not GRAM <= len(own) <= MOST_WORDS:
            raise ValueError(f"a notice has {GRAM} to {MOST_WORDS} words: {notice.text}")
        rows += [(number, notice.label, notice.exact, len(own), at, own[at], own[at + 1]) for at in range(len(own) - 1)]
    table = spark.createDataFrame(rows, "notice int, label string, exact boolean, n_words int, bit int, word string, next string")
    return table.withColumn("hash", F.xxhash64("word", "next")).drop("word", "next")


def find_licenses(texts: DataFrame, keys: list[str], text: str = "text", notices: tuple[Notice, ...] = NAMES + NOTICES, least: float = 0.8, gap: int = 3) -> DataFrame:
    """Places of license notices: ``keys``, notice (number), label, exact, first_word, end_word (exclusive), share.

    Words count from 0. ``keys`` tell texts apart: rows equal in all of them count
    once, so they should hold a digest of the text where ids may repeat; null keys
    are a value like any other. An exact notice is found at each of its places. Of
    the others at least ``least`` of the runs of words must be present, on diagonals
    at most ``gap`` words apart that hold two runs or more each. Only the list of
    notices is broadcast; rows are shuffled only where a run of words fits.
    """
    split = texts.select(*keys, F.explode(F.array(words(F.col(text)))).alias("words"))  # the words are worked out once, not for each use
    runs = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))
    runs = split.where(F.size("words") >= GRAM).select(*keys, F.posexplode(runs).alias("at", "run"))
    runs = runs.select(*keys, "at", F.xxhash64("run.word", "run.next").alias("hash"))
    hits = runs.join(F.broadcast(_places(texts.sparkSession, notices)), "hash")

    facts = ["notice", "label", "exact", "n_words"]
    votes = hits.groupBy(*keys, *facts, (F.col("at") - F.col("bit")).alias("start")).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("seen"))
    enough = F.when(F.col("exact"), F.bit_count("seen") == F.col("n_words") - 1).otherwise(F.bit_count("seen") >= 2)
    order = Window.partitionBy(*keys, "notice").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start", 1, -MOST_WORDS - gap).over(order) > gap)
    places = votes.where(enough).withColumn("place", F.sum(F.when(apart, 1).otherwise(0)).over(order))
    places = places.groupBy(*keys, *facts, "place").agg(F.bit_or("seen").alias("seen"), F.min("start").alias("first_word"), F.max("start").alias("last"))
    share = F.bit_count("seen") / (F.col("n_words") - 1)
    found = places.select(*keys, "notice", "label", "exact", F.greatest("first_word", F.lit(0)).cast("long").alias("first_word"),
                          (F.col("last") + F.col("n_words")).cast("long").alias("end_word"), share.alias("share"))
    return found.where(F.col("share") >= least)
