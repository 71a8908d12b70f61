"""Find licence notices by word-bigram overlap with known wordings.

Texts and templates are compared after normalising: lower case, and anything
but letters and digits parts words, line breaks too. So a notice may be wrapped
over lines or stand between other sentences. The Dice coefficient of a run of
words and a template is twice the distinct bigrams they share over the bigrams
of both, where repeats of a template's bigram count once. The likest run begins and ends with a bigram of the template, and its
bigram count lies within what the threshold allows, so no others are compared.
A run must also hold the version and the family that the template names.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.tables import documents

#: Least Dice coefficient of a match.
LIKE = 0.8
#: A word that tells one licence from another; a notice has every bigram of the wording with one.
TELLING = re.compile(r"[0-9]+|gnu|cc0")
#: A character that parts words.
PARTS = r"[^\p{L}\p{N}]"
#: Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
]


def _bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _hits(text: Column, grams: list[str]) -> Column:
    """The places, counted in words, at which ``text`` has one of ``grams``."""
    normal = F.trim(F.lower(F.regexp_replace(text, f"{PARTS}+", " ")))

    def found(words: Column) -> Column:
        others = F.size(words) - 1
        pairs = F.zip_with(F.slice(words, 1, others), F.slice(words, 2, others), lambda a, b: F.concat_ws(" ", a, b))
        return F.filter(F.transform(pairs, lambda gram, at: F.when(gram.isin(grams), F.struct(at.alias("at"), gram.alias("gram")))), lambda hit: hit.isNotNull())

    return _with(F.split(normal, " "), found)


def _runs(hits: Column, name: str, template: list[str], like: float) -> Column:
    """For each place at which a run can begin that is like the template, the likest one."""
    size = len(set(template))
    # Bigram counts with which a run can be like enough; it shares no more bigrams than it has.
    telling = sorted({gram for gram in template if any(map(TELLING.fullmatch, gram.split()))})
    least, most = math.ceil(size * like / (2 - like)), math.floor(len(template) * (2 - like) / like)

    def likest(near: Column) -> Column:
        def run(last: Column, i: Column) -> Column:
            length = last["at"] - near[0]["at"] + 1
            grams = F.array_distinct(F.slice(near["gram"], 1, i + 1))
            shared = F.size(grams)
            dice = 2.0 * shared / (length - (i + 1) + shared + size)
            if telling:
                told = F.size(F.array_intersect(grams, F.array(*map(F.lit, telling)))) == len(telling)
                dice = F.when(told, dice).otherwise(0.0)
            return F.struct(dice.alias("dice"), F.lit(name).alias("license"), length.alias("length"), (-near[0]["at"]).alias("before"))

        return F.when(F.size(F.array_distinct(near["gram"])) >= least, F.array_max(F.transform(near, run)))

    def begun(own: Column) -> Column:
        def at(first: Column, i: Column) -> Column:
            return _with(F.filter(F.slice(own, i + 1, most), lambda hit: hit["at"] < first["at"] + most), likest)

        return F.filter(F.transform(own, at), lambda run: run["dice"] >= like)

    own = F.filter(hits, lambda hit: hit["gram"].isin(template))
    return F.when(F.size(F.array_intersect(hits["gram"], F.array(*map(F.lit, template)))) >= least, _with(own, begun))


def _apart(runs: Column) -> Column:
    """The likest runs of which no two share a word."""

    def add(kept: Column, run: Column) -> Column:
        # Runs of n bigrams have n + 1 words.
        shared = F.exists(kept, lambda k: (-k["before"] <= run["length"] - run["before"]) & (-run["before"] <= k["length"] - k["before"]))
        return F.when(shared, kept).otherwise(F.concat(kept, F.array(run)))

    return F.aggregate(F.sort_array(runs, asc=False), F.slice(runs, 1, 0), add)


def _notices(text: Column, runs: Column) -> Column:
    """Where each run stands in ``text``, and its words as they are written there."""

    def notices(pieces: Column) -> Column:
        def notice(run: Column) -> Column:
            before = F.concat(F.regexp_extract(text, f"^{PARTS}*", 0), F.array_join(F.slice(pieces, 1, -run["before"]), ""))
            line = F.length(before) - F.length(F.replace(before, F.lit("\n"), F.lit("")))
            written = F.regexp_replace(F.array_join(F.slice(pieces, 1 - run["before"], run["length"] + 1), ""), r"\s+$", "")
            return F.struct(line.alias("line"), run["license"].alias("license"), run["dice"].alias("dice"), written.alias("notice"))

        return F.transform(runs, notice)

    return F.when(F.size(runs) > 0, _with(F.regexp_extract_all(text, F.lit(rf"[\p{{L}}\p{{N}}]+{PARTS}*"), F.lit(0)), notices))


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] = TEMPLATES, like: float = LIKE) -> DataFrame:
    """(key, line, license, dice, notice) for every run of words that matches a template.

    ``line`` is the one in which the notice begins, from 0. Of runs that share
    words the likest counts, ties to the last identifier in order, then to the
    longest. Null and empty texts have no notices; repeated rows give repeated
    results. Texts are read whole, however long.
    """
    known = [(name, grams) for name, wording in templates if (grams := _bigrams(wording))]
    every = sorted({gram for _, grams in known for gram in grams})

    def found(hits: Column) -> Column:
        runs = F.flatten(F.array_compact(F.array(*(_runs(hits, name, grams, like) for name, grams in known))))
        return _with(_with(runs, _apart), lambda kept: _notices(F.col(text), kept))

    return docs.select(F.col(key), F.inline(_with(_hits(F.col(text), every), found)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the corpus."""
    return license_notices(documents(spark, folder, "doc_id", "text"))
