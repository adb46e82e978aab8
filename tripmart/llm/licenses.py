"""License scan: find notices in whole documents, also when slightly altered.

Template and document texts become word shingles.  Overlapping windows of each
document are MinHashed with one row per band; a window that shares any band
with a template is a candidate, and the exact share of the template's shingles
inside the window decides.

Windows are a quarter longer than the longest template of their class and start
every quarter of its length, so a notice always lies wholly inside one
of them and shares at least two fifths of the union; with 24 bands such a window is
missed with a probability under 0.6 ** 24, about 5 in a million.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import written

SHINGLE, BANDS, CONTAINMENT = 5, 24, 0.8
MASKS = [((i + 1) * 0x9E3779B97F4A7C15) % 2**63 for i in range(BANDS)]

#: Wording of common notices, as published with the licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files",
    "BSD-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "GPL-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU General Public License as published by the Free Software Foundation",
}


def template_words(text: str) -> list[str]:
    return [w for w in re.split(r"[^a-z0-9]+", text.lower()) if w]


def needed_words(words: list[str], containment: float) -> set[str]:
    """Words of which any match holds at least one: they touch more shingles than a match may miss."""
    shingles = {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}
    may_miss = int((1 - containment) * len(shingles) + 1e-9)
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(any(w in chosen for w in s) for s in shingles) > may_miss:
            break
        chosen.add(word)
    return chosen


def shingle_hashes(words: Column) -> Column:
    """Hashes of each run of five words, in order; of all words together if they are fewer."""
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.array_join(F.slice(words, i + 1, SHINGLE), " ")))


def band_keys(shingles: Column) -> Column:
    """One (band, least hash) key per band; each band orders the hashes under its own mask."""
    return F.array(*[F.struct(F.lit(b).alias("band"), F.array_min(F.transform(shingles, lambda h: h.bitwiseXOR(F.lit(m)))).alias("least"))
                     for b, m in enumerate(MASKS)])


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, containment: float = CONTAINMENT, id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per document and notice found: id, license, containment, word.

    ``containment`` is the largest share of the notice's shingles in a window,
    ``word`` the position where the first such window starts.  Rows with the
    same id count as one document; null and empty texts hold no notice.  Only
    documents with a word that every match needs are cut into windows, and only
    windows with a shingle of some notice are looked at; neither loses a match.
    """
    spark = docs.sparkSession
    cut = {name: template_words(body) for name, body in notices.items()}
    cut = {name: words for name, words in cut.items() if words}
    spans = {name: SHINGLE * 2 ** max(0, -(-len(words) // SHINGLE) - 1).bit_length() for name, words in cut.items()}
    templates = (
        spark.createDataFrame([(n, w, spans[n]) for n, w in cut.items()], "license string, words array<string>, span int")
        .select("license", "span", F.array_distinct(shingle_hashes(F.col("words"))).alias("wanted"))
        .select("license", "span", "wanted", F.explode(band_keys(F.col("wanted"))).alias("key"))
    )
    wanted = {h for row in templates.select("wanted").distinct().collect() for h in row["wanted"]}
    needed = set().union(*(needed_words(w, containment) for w in cut.values()))
    lowered = F.lower(F.col(f"`{text}`"))
    may_match = F.lit(False)
    for word in sorted(needed):
        may_match = may_match | F.contains("lowered", F.lit(word))
    shingled = (
        docs.select(F.col(f"`{id}`").alias("doc"), lowered.alias("lowered")).where(may_match)
        .select("doc", F.filter(F.split("lowered", "[^a-z0-9]+"), lambda w: w != "").alias("words"))
        .select("doc", shingle_hashes(F.col("words")).alias("shingles"))
    )
    # Written, because Spark would else move filters below and hash all shingles again for each one.
    shingled = written(shingled, "licenses")
    # Windows are cut only round shingles that some notice has, and before rows multiply.
    known = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1), lambda i: F.get("shingles", i).isin(wanted))
    spanned = (
        shingled.select("doc", "shingles", known.alias("known")).where(F.size("known") > 0)
        .select("*", F.explode(F.array(*[F.lit(s) for s in sorted(set(spans.values()))])).alias("span"))
        .withColumn("step", F.greatest(F.floor(F.col("span") / 4), F.lit(1)).cast("int"))
        .withColumn("width", F.col("span") + F.col("step") - (SHINGLE - 1))
    )
    step, width = F.col("step"), F.col("width")
    first = lambda at: (F.ceil(F.greatest(at - width + 1, F.lit(0)) / step) * step).cast("int")
    starts = F.array_distinct(F.flatten(F.transform("known", lambda at: F.sequence(first(at), (F.floor(at / step) * step).cast("int"), step))))
    windows = (
        spanned.select("doc", "span", "shingles", "width", starts.alias("starts"))
        .select("doc", "span", F.explode(F.transform("starts", lambda at: F.struct(
            at.alias("word"), F.slice("shingles", at + 1, width).alias("window")))).alias("cut"))
        .select("doc", "span", "cut.word", "cut.window")
    )
    share = F.size(F.array_intersect("wanted", "window")) / F.size("wanted")
    return (
        windows.select("doc", "span", "word", "window", F.explode(band_keys(F.col("window"))).alias("key"))
        .join(templates, ["span", "key"])
        .select("doc", "license", "word", share.alias("containment")).where(F.col("containment") >= containment)
        .groupBy("doc", "license").agg(F.max("containment").alias("containment"), F.min("word").alias("word"))
        .withColumnRenamed("doc", id)
    )
