"""Find license names and license notices in texts by voting on diagonals.

Every pair of neighbouring words of a text is hashed and joined to the places
where license templates have the same pair.  A match at text place ``p`` and
template place ``t`` votes for the diagonal ``p - t``, the place where the
template would start.  A license name counts where its diagonal has all votes.
For longer notices, neighbouring diagonals are merged, so that words added or
left out don't break a match, and the merged span is verified: it must cover
most of the template and be hardly longer than it.

All steps are built-in column functions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Names that count wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Wordings of notices, matched approximately, with the exact license they name.
NOTICES = {
    "apache license version 2.0": "apache-2.0",
    "licensed under the apache license version 2.0 you may not use this file except in compliance with the license "
    "you may obtain a copy of the license at": "apache-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "cc by 4.0": "cc-by-4.0",
    "cc by sa 4.0": "cc-by-sa-4.0",
    "cc by nc 4.0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution 4.0 international license": "cc-by-4.0",
    "mozilla public license version 2.0": "mpl-2.0",
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
COVERAGE = 0.8
# Diagonals this close belong to one match; a span may be longer by as much.
MAX_SHIFT = 3
# Templates of fewer word pairs must be covered whole: one word of them can be
# the version that tells two licenses apart.
SHORT_PAIRS = 10
MIN_VOTES = 2


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all characters beyond ASCII, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def pair_hashes(tokens: Column) -> Column:
    """Hash of every word with its successor; the last one pairs with nothing."""
    return F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def template_places(spark: SparkSession) -> DataFrame:
    """Every word pair of the templates: ``pair``, ``template``, ``label``, ``exact``, ``pairs``, ``at``."""
    entries = [(t, label, True) for t, label in PHRASES.items()] + [(t, label, False) for t, label in NOTICES.items()]
    rows = [
        F.struct(F.lit(i).alias("template"), F.lit(t).alias("text"), F.lit(label).alias("label"), F.lit(e).alias("exact"))
        for i, (t, label, e) in enumerate(entries)
    ]
    tokens = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", words(F.col("text")))
    pairs = F.size("words") - 1
    return tokens.select(
        "template",
        "label",
        "exact",
        pairs.alias("pairs"),
        F.posexplode(F.slice(pair_hashes(F.col("words")), F.lit(1), pairs)).alias("at", "pair"),
    )


def license_matches(docs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Verified matches of license templates, and rows without a match for all other texts.

    Returns ``row`` (a number for each row of ``docs``), ``doc_id`` and
    ``n_words``, and for a match its ``label``, whether it is an ``exact`` name,
    its ``start`` in words and the share of the template ``covered``.
    """
    places = template_places(docs.sparkSession)
    # As many numbers as the templates have words.
    known = [r.pair for r in places.select("pair").distinct().collect()]
    tokens = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text").cast("string")).alias("words")
    )
    text = ["row", "doc_id", "n_words"]
    hits = F.array_compact(
        F.transform("pairs_at", lambda pair, i: F.when(pair.isin(known), F.struct(i.alias("place"), pair.alias("pair"))))
    )
    votes = (
        tokens.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), pair_hashes(F.col("words")).alias("pairs_at"))
        .select(*text, F.explode_outer(hits).alias("hit"))
        .select(*text, "hit.place", "hit.pair")
        .join(F.broadcast(places), "pair", "left")
        .withColumn("start", F.col("place") - F.col("at"))
    )
    template = ["template", "label", "exact", "pairs"]
    # All further steps group by the row of the text and need no other exchange.
    diagonals = votes.repartition("row").groupBy(*text, *template, "start").agg(F.collect_list("at").alias("at"))
    enough = F.size("at") >= F.when(F.col("exact"), F.col("pairs")).otherwise(MIN_VOTES)
    # A diagonal with too few votes becomes a row without a template: its text stays.
    strong = diagonals.select(*text, *(F.when(enough, F.col(c)).alias(c) for c in [*template, "start", "at"]))
    in_order = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(in_order) > MAX_SHIFT)
    merged = (
        strong.withColumn("apart", F.when(F.col("template").isNull(), 0).otherwise(F.coalesce(apart, F.lit(True)).cast("int")))
        .withColumn("match", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*text, *template, "match")
        .agg(
            F.min("start").alias("start"),
            F.min(F.col("start") + F.array_min("at")).alias("first"),
            F.max(F.col("start") + F.array_max("at")).alias("last"),
            F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("found"),
        )
    )
    covered = F.col("found") / F.col("pairs")
    needed = F.when(F.col("pairs") < SHORT_PAIRS, 1.0).otherwise(coverage)
    verified = (covered >= needed) & (F.col("last") - F.col("first") < F.col("pairs") + MAX_SHIFT)
    found = {"label": F.col("label"), "exact": F.col("exact"), "start": F.col("start"), "covered": covered}
    return merged.select(*text, *(F.when(verified, c).alias(n) for n, c in found.items()))


def license_scan(docs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """License names and notices of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base``
    (places where a license name stands), ``first_word`` and ``last_word`` (the
    first and last of these places, counted in words from 0, else null),
    ``base_labels`` (of the names) and ``labels`` (of names and notices), both
    distinct, sorted and joined by commas, and ``score``, the best coverage of
    a match or 0.  A null text has no words; repeated rows stay apart; other
    columns are ignored.
    """
    name = F.col("exact")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    return (
        license_matches(docs, coverage)
        .groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(name).alias("n_base"),
            F.min(F.when(name, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(name, F.col("start"))).cast("long").alias("last_word"),
            joined(F.when(name, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def documents_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in the ``documents`` table in ``folder``."""
    return license_scan(spark.read.parquet(f"{folder}/documents.parquet"))
