"""Finding licence notices in documents.

A notice is known by its five-word shingles; one of fewer words is a single shingle
of its own length, which is looked for at every word. Texts and templates are cut into
overlapping windows of six words, so a window has two shingles, and each window
gets one minimum of its shingle hashes for each of twelve permutations. A window
that agrees with a template's window in any of them is retrieved. One that
shares only one of its two shingles with a one-shingle template agrees in a
permutation with probability 1/2, so it is missed once in 2 ** 12 cases; windows
that are equal always agree.

The shingles of retrieved windows are then compared with the templates' own. A
template is reported for a document that has at least ``min_containment`` of its
shingles close to each other, with where they begin. Shingles that hold the words by
which licences and their versions differ must be among them.

The templates' window values are a few thousand numbers, whatever the size of
the corpus; they are part of the plan. Texts are read once and never shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import broadcast_if_small

SHINGLE = 5
PERMUTATIONS = 12
WINDOWS = "array<struct<position: int, first: bigint, second: bigint>>"

#: Public licence notices, by SPDX identifier and a number for its wording. Notices of
#: different licences may differ in a few words only. Those are in braces: a text has the
#: notice only if it has them, in their place among the words around them.
NOTICES = {
    "Apache-2.0/1": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0/2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "Apache-2.0/3": "Apache License Version 2.0, January 2004",
    "MIT/1": "Released under the MIT License.",
    "MIT/2": "Licensed under the MIT License.",
    "MIT/3": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    "GPL-1.0/1": "{GNU GENERAL} PUBLIC LICENSE {Version 1}, February 1989",
    "GPL-2.0/1": """This program is free software; you can redistribute it and/or modify it under the terms of the {GNU
        General} Public License as published by the Free Software Foundation; either {version 2 of} the License""",
    "GPL-2.0/2": "{GNU GENERAL} PUBLIC LICENSE {Version 2}, June 1991",
    "GPL-2.0/3": "This work is licensed under the {GNU General} Public License, {version 2}.",
    "GPL-3.0/1": "This work is licensed under the {GNU General} Public License, {version 3}.",
    "GPL-3.0/2": """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU
        General} Public License as published by the Free Software Foundation, either {version 3 of} the License""",
    "GPL-3.0/3": "{GNU GENERAL} PUBLIC LICENSE {Version 3}, 29 June 2007",
    "LGPL-2.0/1": "GNU {LIBRARY GENERAL} PUBLIC LICENSE {Version 2}, June 1991",
    "LGPL-2.1/1": """it under the terms of the GNU {Lesser General} Public License as published by the Free Software
        Foundation; either {version 2.1 of} the License""",
    "LGPL-2.1/2": "GNU {LESSER GENERAL} PUBLIC LICENSE {Version 2.1}, February 1999",
    "LGPL-3.0/1": """it under the terms of the GNU {Lesser General} Public License as published by the Free Software
        Foundation, either {version 3 of} the License""",
    "LGPL-3.0/2": "GNU {LESSER GENERAL} PUBLIC LICENSE {Version 3}, 29 June 2007",
    "AGPL-3.0/1": """it under the terms of the GNU {Affero General} Public License as published by the Free Software
        Foundation, either {version 3 of} the License""",
    "AGPL-3.0/2": "GNU {AFFERO GENERAL} PUBLIC LICENSE {Version 3}, 19 November 2007",
    "GFDL-1.2/1": "GNU Free Documentation License {Version 1.2}, November 2002",
    "GFDL-1.3/1": "GNU Free Documentation License {Version 1.3}, 3 November 2008",
    "MPL-1.1/1": "MOZILLA PUBLIC LICENSE {Version 1.1}",
    "MPL-2.0/1": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-2.0/2": "Mozilla Public License {Version 2.0}",
    "Artistic-1.0/1": """The intent of this document is to state the conditions under which a Package may be copied, such that
        the Copyright Holder maintains some semblance of artistic control over the development of the package""",
    # All BSD licences begin so; the one of three clauses also has the second passage.
    "LicenseRef-BSD/1": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "BSD-3-Clause/1": """nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission""",
    "LicenseRef-All-Rights-Reserved/1": "All rights reserved.",
    "CC0-1.0/1": "Creative Commons Legal Code CC0 1.0 Universal",
    "CC-BY-4.0/1": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0/1": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0/1": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0/2": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0/2": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0/2": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}

_MASKS = [(0x9E3779B97F4A7C15 * (2 * i + 1) ** 3) % 2**64 - 2**63 for i in range(PERMUTATIONS)]


def _words(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def _shingle(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(length)])


def _shingles(words: Column, length: int = SHINGLE) -> Column:
    """One hash for every ``length`` words in a row; none for texts of fewer."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    hashes = F.transform(starts, lambda at: _shingle(words, at, length))
    return F.when(F.size(words) >= length, hashes).otherwise(F.array().cast("array<bigint>"))


def _brief_windows(words: Column, length: int, known: list[int]) -> Column:
    """A window for every ``length`` words in a row whose hash is in ``known``."""
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - length), lambda at: _shingle(words, at, length).isin(known))
    window = lambda at: F.struct(
        at.alias("position"), _shingle(words, at, length).alias("first"), _shingle(words, at, length).alias("second")
    )
    return F.when(F.size(words) >= length, F.transform(starts, window))


def _windows(table: DataFrame, step: int, brief: dict[int, list[int]] | None = None) -> DataFrame:
    """A row for every ``step``-th window of each row's shingles: ``position``, and
    its two shingles ``first`` and ``second`` (equal where a text ends with one). The
    shingles in ``brief``, by their number of words, have windows of their own."""
    at = lambda i: F.get(F.col("shingles"), i)
    pair = lambda i: F.struct(i.alias("position"), at(i).alias("first"), F.coalesce(at(i + 1), at(i)).alias("second"))
    starts = F.when(F.size("shingles") > 0, F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(step)))
    windows = [F.transform(starts, pair), *(_brief_windows(F.col("words"), *item) for item in (brief or {}).items())]
    if brief:
        windows = [F.concat(*[F.coalesce(some, F.array().cast(WINDOWS)) for some in windows])]
    # Spark puts a filter on the array's size below an inner explode, with all that
    # makes the array written out in it again. An outer one has no such filter.
    return (
        table.withColumn("window", F.explode_outer(windows[0]))
        .select(*[c for c in table.columns if c not in ("words", "shingles")], "window.*")
        .where(F.col("position").isNotNull())
    )


def _minima() -> list[Column]:
    """The smaller of a window's two hashes under each permutation."""
    return [F.least(*[F.col(c).bitwiseXOR(F.lit(mask)) for c in ("first", "second")]) for mask in _MASKS]


def decisive_words(notice: str) -> list[tuple[int, int]]:
    """First and last word number of each part of a notice that is in braces."""
    spans, n_words = [], 0
    for number, part in enumerate(re.split(r"[{}]", notice)):
        first, n_words = n_words, n_words + len(re.findall(r"[^\W_]+", part))
        if number % 2:
            spans.append((first, n_words - 1))
    return spans


def _with_shingles(table: DataFrame, text: Column) -> DataFrame:
    return table.withColumn("words", _words(text)).withColumn("shingles", _shingles(F.col("words")))


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, str] = NOTICES,
    min_containment: float = 0.8,
) -> DataFrame:
    """``(id, license, containment, first_word)`` for each notice found in a document.

    ``license`` is a key of ``notices``, ``containment`` the share of its distinct
    shingles found, and ``first_word`` the number of the word, from 0, where the
    best occurrence begins. Case, punctuation and white space don't matter. Texts
    that are NULL or empty have no notice. Rows that repeat an id count as one
    document. Notices need a word; what stands in braces must be found with the words
    around it (see ``NOTICES``).
    """
    spark = docs.sparkSession
    words = F.col("words")
    longest = F.coalesce(*[F.when(F.size(words) >= n, _shingles(words, n)) for n in range(SHINGLE, 0, -1)])
    spans = {name: decisive_words(notice) for name, notice in notices.items()}
    if any(last - first >= SHINGLE for marked in spans.values() for first, last in marked):
        raise ValueError(f"braces may hold {SHINGLE} words at most")
    templates = spark.createDataFrame(
        [(name, notice, spans[name]) for name, notice in notices.items()],
        "license string, notice string, decisive array<struct<first: int, last: int>>",
    )
    templates = templates.withColumn("words", _words(F.col("notice"))).withColumn("shingles", longest).cache()
    brief: dict[int, list[int]] = {}
    for row in templates.where(F.size(words) < SHINGLE).select("license", F.size(words).alias("n"), "shingles").collect():
        if not row.n:
            raise ValueError(f"notice without a word: {row.license}")
        brief.setdefault(row.n, []).append(row.shingles[0])
    # One row: the window values of all templates, by permutation.
    minima = [F.collect_set(minimum).alias(f"m{i}") for i, minimum in enumerate(_minima())]
    known = _windows(templates.drop("notice"), 1).agg(*minima).first()
    retrieved = " OR ".join(
        f"least(first ^ {mask}L, second ^ {mask}L) IN ({', '.join(f'{value}L' for value in known[i])})"
        for i, mask in enumerate(_MASKS)
    ).replace(f"{-2**63}L", f"({-2**63 + 1}L - 1L)")

    own = templates.select(
        "license",
        "decisive",
        F.least(F.size("words"), F.lit(SHINGLE)).alias("length"),
        F.size(F.array_distinct("shingles")).alias("n_shingles"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    within = lambda span: (span["first"] >= F.col("offset")) & (span["last"] < F.col("offset") + F.col("length"))
    own = own.withColumn("decides", F.filter("decisive", within)).groupBy("license", "decisive", "n_shingles", "shingle")
    own = own.agg(F.min("offset").alias("offset"), F.flatten(F.collect_list("decides")).alias("decides"))
    own = broadcast_if_small(own.withColumn("n_decisive", F.size("decisive")).drop("decisive"), 100_000)
    texts = _with_shingles(
        docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")), F.col("text")
    ).drop("text")
    hits = (
        _windows(texts, 2, brief)
        .where(retrieved)
        .select("id", F.posexplode(F.array("first", "second")).alias("next", "shingle"), "position")
        .join(own, "shingle")
        # Shingles of one occurrence agree on where the notice begins, up to changed words.
        .withColumn("begins", F.col("position") + F.col("next") - F.col("offset"))
        .withColumn("place", F.floor(F.col("begins") / F.col("n_shingles")))
    )
    # An occurrence may lie across two places, so each also counts for the one before.
    near = hits.withColumn("place", F.explode(F.array(F.col("place"), F.col("place") - 1)))
    found = near.groupBy("id", "license", "n_shingles", "n_decisive", "place").agg(
        F.size(F.collect_set("shingle")).alias("n_found"),
        F.size(F.array_distinct(F.flatten(F.collect_set("decides")))).alias("n_decided"),
        F.min("begins").alias("begins"),
    )
    share = F.col("n_found") / F.col("n_shingles")
    best = F.max(F.struct(share.alias("containment"), (-F.greatest("begins", F.lit(0))).alias("before")))
    return (
        found.where((share >= min_containment) & (F.col("n_decided") == F.col("n_decisive")))
        .groupBy("id", "license")
        .agg(best.alias("best"))
        .select(
            F.col("id").alias(id_col),
            "license",
            F.col("best.containment").alias("containment"),
            (-F.col("best.before")).cast("long").alias("first_word"),
        )
    )
