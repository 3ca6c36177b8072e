"""Licence notices in text, found by word-bigram overlap with templates.

Templates are one-sentence notices, standard file headers and full licence
texts; long ones are cut into passages. A stretch of words matches a passage if
the Dice coefficient of their word bigrams reaches ``threshold``. Stretches may
start and end anywhere and run across line breaks.

A stretch that matches shares so many bigrams with the passage that it holds at
least one of any few of them. The longest few, which are the rarest, pick the
texts that are looked at closely. Only built-in functions are used; of texts
only the places of shared bigrams are shuffled.
"""

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.quality import let

#: Licence names and the notices that declare them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-header": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "GPL": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "LGPL-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0.",
    "CC0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "proprietary": "All rights reserved.",
}


#: Full licence texts, one file for each licence.
TEXTS = Path(__file__).with_name("license_texts")
#: Words of a passage, about.
PASSAGE = 60


def normal_words(text: Column) -> Column:
    """Lower-case words and numbers of a text, without punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    pairs = F.arrays_zip(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1))
    return F.when(F.size(words) > 1, F.transform(pairs, lambda p: F.concat_ws(" ", p["0"], p["1"]))).otherwise(
        F.array().cast("array<string>")
    )


def _passages(text: str) -> list[list[str]]:
    """Distinct bigrams of each passage of a template."""
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    n = max(1, round(len(words) / PASSAGE))
    cuts = [len(words) * k // n for k in range(n + 1)]
    parts = [words[a:b] for a, b in zip(cuts, cuts[1:])]
    return [sorted({f"{a} {b}" for a, b in zip(part, part[1:])}) for part in parts]


def _stretches(hits: Column, size: Column, threshold: float) -> Column:
    """The best stretch from each hit on, if it reaches ``threshold``.

    ``hits`` are the places of a passage's bigrams in a text, by place, each
    with the place before it that holds the same bigram.
    """
    longest = F.floor(size * (2 - threshold) / threshold).cast("int")
    least = F.ceil(size * threshold / (2 - threshold)).cast("int")

    def from_hit(first, i):
        def longer(best, hit):
            shared = best["shared"] + F.when(hit["before"] >= first["at"], 0).otherwise(1)
            seen = best["seen"] + 1
            # Bigrams of the passage count once, however often they occur.
            width = hit["at"] - first["at"] + 1 - (seen - shared)
            dice = 2 * shared / (width + size)
            better = (dice > best["dice"]) & (width <= longest)
            return F.struct(
                shared.alias("shared"), seen.alias("seen"),
                F.when(better, dice).otherwise(best["dice"]).alias("dice"),
                F.when(better, shared).otherwise(best["held"]).alias("held"),
                F.when(better, hit["at"]).otherwise(best["end"]).alias("end"),
            )

        none = F.struct(
            F.lit(0).alias("shared"), F.lit(0).alias("seen"), F.lit(0.0).alias("dice"), F.lit(0).alias("held"), F.lit(0).alias("end")
        )
        found = F.aggregate(F.filter(F.slice(hits, i + 1, 2 * longest), lambda h: h["at"] < first["at"] + 2 * longest), none, longer)
        return F.when(
            F.get(hits, i + least - 1)["at"] < first["at"] + 2 * longest,
            let(found, lambda b: F.struct(
                (-b["held"]).alias("rank"), (-b["dice"]).alias("dice"), first["at"].alias("start"), b["end"].alias("end"),
                first["line_no"].alias("line_no"),
            )),
        )

    return F.filter(F.transform(hits, from_hit), lambda x: -x["dice"] >= threshold)


def _apart(found: Column) -> Column:
    """Of stretches that overlap, the first."""
    return F.aggregate(
        found,
        F.slice(found, 1, 0),
        lambda kept, x: F.when(
            F.exists(kept, lambda y: (y["start"] <= x["end"] + 1) & (x["start"] <= y["end"] + 1)), kept
        ).otherwise(F.concat(kept, F.array(x))),
    )


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, threshold: float = 0.8) -> DataFrame:
    """``doc_id, line_no, license, dice``: every notice or licence passage, and the line it starts in.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Lines
    count from 1 and end at a newline. Of matches that overlap, the one that
    shares most bigrams counts, then the closest, then the first by name. Null
    and empty texts match nothing; repeated rows are reported as often as they
    occur. ``templates`` take the place of all known notices and texts.
    """
    known = [*(templates or TEMPLATES).items()]
    if not templates:
        known += [(p.stem, p.read_text()) for p in sorted(TEXTS.glob("*.txt"))]
    passages = [(name, part) for name, text in known for part in _passages(text) if part]
    telling = set()
    for _, part in passages:
        least = math.ceil(len(part) * threshold / (2 - threshold) - 1e-9)
        telling.update(sorted(part, key=lambda g: (-len(g), g))[: len(part) - least + 1])
    rows = [(g, k, name, len(part)) for k, (name, part) in enumerate(passages) for g in part]
    wanted = docs.sparkSession.createDataFrame(rows, "pair string, passage int, license string, size int")

    text = F.coalesce("text", F.lit(""))
    pairs = bigrams(normal_words(text))
    chosen = F.split(F.lit("|".join(sorted(telling))), r"\|")
    lines = F.flatten(
        F.transform(F.split(text, "\n"), lambda x, i: F.array_repeat(i + 1, F.size(normal_words(x))))
    )
    places = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
        .where(F.arrays_overlap(pairs, chosen))
        .select("row", "doc_id", F.posexplode(F.arrays_zip(pairs.alias("pair"), lines.alias("line_no"))).alias("at", "word"))
        .select("row", "doc_id", "at", "word.pair", "word.line_no")
    )
    by_pair = (
        places.join(F.broadcast(wanted), "pair")
        .groupBy("row", "doc_id", "passage", "license", "size")
        .agg(F.sort_array(F.collect_list(F.struct("pair", "at", "line_no"))).alias("hits"))
        .where(F.size("hits") >= F.col("size") * threshold / (2 - threshold) - 1e-9)
    )
    before = lambda i: F.get("hits", i - 1)
    by_place = F.transform(
        "hits",
        lambda h, i: F.struct(
            h["at"].alias("at"), h["line_no"].alias("line_no"),
            F.when(before(i)["pair"] == h["pair"], before(i)["at"]).alias("before"),
        ),
    )
    found = by_pair.withColumn("hits", F.sort_array(by_place)).select(
        "row", "doc_id", "license", F.explode(_stretches(F.col("hits"), F.col("size"), threshold)).alias("m")
    )
    # Only matches that overlap, directly or by way of others, have to be compared.
    in_order = Window.partitionBy("row", "doc_id").orderBy("m.start", "m.end")
    reach = F.max("m.end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("apart", F.coalesce(F.col("m.start") > reach + 1, F.lit(True)).cast("int"))
    found = found.withColumn("heap", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = F.sort_array(F.collect_list(F.struct("m.rank", "m.dice", "license", "m.start", "m.end", "m.line_no")))
    return (
        found.groupBy("row", "doc_id", "heap").agg(ranked.alias("found"))
        .select("doc_id", F.explode(_apart(F.col("found"))).alias("m"))
        .select("doc_id", "m.line_no", "m.license", (-F.col("m.dice")).alias("dice"))
    )
