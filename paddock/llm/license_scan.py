"""Find licence notices in documents with a trained classifier, in DataFrame functions only.

Paragraphs are cut into overlapping pieces; those without any word that a
notice needs are passed over. The words and word pairs of every
piece go through a logistic regression over licence families and a class of
other text, which also holds sentences that merely mention a licence.
Where a family is likelier than other text by more than nearly all ordinary
text shows, the family's templates confirm it and give the exact passage.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.frames import bounded_sample, column, cut_lineage, with_once

#: Class of text that puts nothing under a licence.
NONE = "none"
#: No licence, but all rights kept.
PROPRIETARY = "proprietary"
#: How each licence is called in the examples to learn from.
NAMES = {
    "agpl": ["GNU Affero General Public License, version 3", "AGPL-3.0", "GNU AGPL v3"],
    "apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"],
    "bsd": ["BSD 3-Clause License", "BSD license", "BSD-2-Clause", "BSD-style license"],
    "cc-by": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC-BY-3.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "cc-by-nc-nd": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC BY-NC-ND 4.0"],
    "cc-by-nc-sa": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "cc0": ["CC0 1.0 Universal", "CC0-1.0", "Creative Commons Zero license"],
    "epl": ["Eclipse Public License 2.0", "EPL-2.0"],
    "gpl": ["GNU General Public License, version 3", "GPL-2.0-or-later", "GNU GPL v3", "GPL license"],
    "isc": ["ISC License", "ISC"],
    "lgpl": ["GNU Lesser General Public License, version 3", "LGPL-2.1", "GNU LGPL v3"],
    "mit": ["MIT License", "MIT"],
    "mpl": ["Mozilla Public License, v. 2.0", "MPL-2.0"],
    "unlicense": ["Unlicense"],
}
#: Sentences that put something under the licence they name.
GRANTS = [
    "Licensed under the {}.",
    "Released under {}.",
    "This project is licensed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This software is distributed under the {}, see the file LICENSE.",
    "The code is made available under the {}.",
    "Use of this source code is governed by the {}.",
    "This file is subject to the terms of the {}.",
    "You can redistribute it and/or modify it under the terms of the {} as published.",
    "You should have received a copy of the {} along with this program.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Copyright (c) 2020 the authors, under the {}.",
    "This library is {} licensed.",
    "All files are provided under a {}.",
    "It is covered by the {}.",
]
#: Sentences that only speak of a licence.
MENTIONS = [
    "The {} is a popular choice among developers.",
    "Lawyers compared the {} with other licences.",
    "She explained in her talk how the {} came about.",
    "Many companies avoid software under the {}.",
    "What does the {} require?",
    "Unlike the {}, other terms say nothing about patents.",
]
#: Passages of the licences themselves, and of the notices they ask for.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
    ],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability",
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "This material may not be reproduced or distributed without the prior written permission of the publisher.",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}
FAMILIES = sorted({*NAMES, *NOTICES})

#: Templates are patterns of words; a space stands for whatever separates two words.
_CC = "(?:creative commons|cc|creativecommons[.]org/licen[sc]es) (?:attribution|by)"
_NC, _SA, _ND = "non ?commercial|nc", "share ?alike|sa", "no ?deriv[a-z]*|nd"
#: Names of the licences.
NAMED = {
    "agpl": "(?:gnu )?(?:agpl|affero (?:general public|gpl))",
    "apache": "(?:apache(?: software)? licen[sc]e|apache v?[12]|asl ?2)",
    "bsd": "(?:[a-z0-9]+ clause )?bsd",
    "cc-by": f"{_CC}(?! (?:{_NC}|{_SA}|{_ND}))",
    "cc-by-nc": f"{_CC} (?:{_NC})(?! (?:{_SA}|{_ND}))",
    "cc-by-nc-nd": f"{_CC} (?:{_NC}) (?:{_ND})",
    "cc-by-nc-sa": f"{_CC} (?:{_NC}) (?:{_SA})",
    "cc-by-nd": f"{_CC} (?:{_ND})",
    "cc-by-sa": f"{_CC} (?:{_SA})",
    "cc0": "(?:cc ?0|creative commons zero|cc zero)",
    "epl": "(?:epl|eclipse public)",
    "gpl": "(?:(?:gnu )?gpl(?:v?[0-9])?|gnu general public|gnu public licen[sc]e)",
    "isc": "isc",
    "lgpl": "(?:gnu )?(?:lgpl(?:v?[0-9])?|(?:lesser|library) (?:general public|gpl))",
    "mit": "(?:mit|expat)",
    "mpl": "(?:mpl|mozilla public)",
    "unlicense": "unlicense",
}
#: Up to twelve words of the same sentence.
_FILL = r"(?:(?:[^\w.]|[.](?=\w))+\w+){0,12}?"
#: What stands around a name that something is put under; {} is the name.
GRANTING = [
    "(?:copyright|©|licen[sc]ed|released|distributed?|published|available|provided|offered|shared|issued|redistribute|modify|used?|copied|is|are|comes?|falls?)"
    + _FILL + " (?:under|accordance with|terms of)" + _FILL + " {}",
    "(?:governed by|covered by|subject to|received a copy of|uses|adopts)" + _FILL + " {}",
    "spdx license identifier" + _FILL + " {}",
    "licen[sc]e(?: osi approved)?(?: the| new)? {}",
    "(?:copyright|©)" + _FILL + r"(?:[.]\s)?" + _FILL + " {}(?: [0-9a-z]+)? licen[sc]e",
    "{}(?: [0-9a-z]+){0,6} licen[sc]ed",
]
#: Words of the licences themselves.
WORDINGS = {
    "apache": ["apache org licenses license 2", "software distributed under the license is distributed on an as is basis"],
    "bsd": [
        "redistribution and use in source and binary forms",
        "redistributions (?:of source code|in binary form) must (?:retain|reproduce) the above copyright",
        "neither the names? of" + _FILL + " nor the names of" + _FILL + " contributors may be used to endorse",
    ],
    "cc0": ["waived all copyright and related or neighbou?ring rights"],
    "isc": ["permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy",
        "this permission notice shall be included in all copies or substantial portions of the software",
        "authors or copyright holders be liable for any claim",
        "software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"
        "(?! fitness for a particular purpose and noninfringement in no event shall the authors be)",
    ],
    PROPRIETARY: ["all rights reserved", "may not be reproduced" + _FILL + " without" + _FILL + " permission"],
    "unlicense": ["free and unencumbered software released into the public domain"],
}

#: Every template needs one of these words, so text without them is passed over.
TELLING = (
    "(?i)(?<![a-z0-9])(?:licen[sc]es?|gnu|[al]?gpl|general[\\W_]+public|apache|asl|mit|expat|bsd|isc|mpl|mozilla|epl|eclipse|unlicense|creative|cc"
    "|redistributions?|neither|waived|permission|liable|merchantability|rights[\\W_]+reserved|reproduced|unencumbered)"
)
#: What stands between the words to learn from.
SEPARATORS = "[^a-z0-9]+"
#: Words per half of a piece. Neighbours share a half, so a passage of as many words lies whole in one piece.
HALF = 32
#: Share of ordinary pieces that may look more like a licence than the threshold.
FALSE_ALARMS = 0.001
#: Blank lines end a paragraph, but not behind a heading such as "License".
BLANK_LINES = r"(?i)\n(?<!licen[sc]e[:\s=-]{1,20})\s*\n"


def template(family: str) -> str:
    """Pattern of the passages that put text under a licence of the family."""
    granting = [g.replace("{}", NAMED[family]) for g in GRANTING] if family in NAMED else []
    words = "|".join([*WORDINGS.get(family, []), *granting])
    separated = words.replace(" ?", r"[\W_]*").replace(" ", r"[\W_]+")
    return rf"(?i)(?<![a-z0-9])(?:{separated})(?![a-z])"


def paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per run of non-blank lines, with all columns but the text in the struct `row`."""
    others = [column(c).alias(c) for c in docs.columns if c != text]
    blocks = F.split(column(text).cast("string"), BLANK_LINES)
    return docs.select(F.struct(*others).alias("row"), F.explode(blocks).alias("paragraph")).where(F.trim("paragraph") != "")


def pieces(frame: DataFrame) -> DataFrame:
    """Cut `paragraph` into overlapping pieces, one row each as `piece`, that cover all of it unchanged."""
    halves = with_once(frame, "_halves", F.regexp_extract_all("paragraph", F.lit(rf"(?:\S++\s*+){{1,{HALF}}}+"), F.lit(0)))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("_halves") - 2))
    joined = F.transform(starts, lambda i: F.concat_ws("", F.get("_halves", i), F.get("_halves", i + 1)))
    return halves.select(*[column(c) for c in frame.columns if c != "paragraph"], F.explode(joined).alias("piece"))


def with_grams(frame: DataFrame) -> DataFrame:
    """Append the words and the neighbouring word pairs of `piece` as `grams`."""
    words = with_once(frame, "_words", F.split(F.lower("piece"), SEPARATORS))
    pairs = F.transform("_words", lambda w, i: F.concat_ws(" ", w, F.get("_words", i + 1)))
    return words.withColumn("grams", F.concat("_words", pairs)).drop("_words")


@dataclass
class LicenseModel:
    """Classifier and the log-odds against other text that ordinary text stays below."""

    classifier: PipelineModel
    threshold: float


def examples() -> list[tuple[str, str]]:
    """Sentences with the family they put something under, or none."""
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    for family, names in NAMES.items():
        rows += [(family, sentence.format(name)) for name in names for sentence in GRANTS]
        rows += [(NONE, sentence.format(name)) for name in names for sentence in MENTIONS]
    return rows


def vocabulary() -> list[str]:
    """Words and word pairs of the examples; no others tell a licence."""
    split = [re.split(SEPARATORS, sentence.lower()) for _, sentence in examples()]
    return sorted({gram for words in split for gram in (*words, *map(" ".join, zip(words, words[1:])))} - {""})


def train(docs: DataFrame, text: str = "text", max_documents: int = 1000, max_pieces: int = 4000) -> LicenseModel:
    """Learn families from example sentences and ordinary text from a bounded sample of documents.

    At most max_documents texts, of which the first 100,000 characters count
    here, give at most max_pieces ordinary pieces; those that mention a licence
    are left out. Half of them are learned, and the examples are also shown
    among their words; the other half and the mere mentions set the threshold. Without any document
    the model knows the examples alone.
    """
    texts = docs.select(F.substring(column(text).cast("string"), 1, 100_000).alias("text")).where("text <> ''")
    parts = pieces(paragraphs(bounded_sample(texts, max_documents))).select("piece")
    plain = parts.where("not lower(piece) rlike 'licen[sc]e|rights reserved|permission|gpl|creative commons'").distinct()
    numbered = plain.limit(max_pieces).withColumn("number", F.row_number().over(Window.orderBy(F.xxhash64("piece"))) - 1)
    ordinary = cut_lineage(numbered)
    learned, kept_out = ordinary.where("number % 2 = 0"), ordinary.where("number % 2 = 1")
    numbered_examples = [(i, *example) for i, example in enumerate(examples())]
    shown = docs.sparkSession.createDataFrame(numbered_examples, "number int, family string, piece string")
    around = learned.select((F.col("number") / 2).cast("int").alias("number"), F.col("piece").alias("around"))
    among = F.concat_ws(" ", F.substring_index("around", " ", 24), "piece", F.substring_index("around", " ", -24))
    embedded = shown.join(around, "number").select("family", among.alias("piece"))
    rows = shown.select("family", "piece").unionByName(embedded).unionByName(learned.select(F.lit(NONE).alias("family"), "piece"))
    classes = F.array_position(F.array(*[F.lit(f) for f in [NONE, *FAMILIES]]), F.col("family")) - 1
    stages = [
        CountVectorizerModel.from_vocabulary(vocabulary(), inputCol="grams", outputCol="features", binary=True),
        LogisticRegression(regParam=1e-4, maxIter=40, family="multinomial", standardization=False),
    ]
    classifier = Pipeline(stages=stages).fit(cut_lineage(with_grams(rows.withColumn("label", classes.cast("double")))))
    other = kept_out.select("piece").unionByName(shown.where(F.col("family") == NONE).select("piece"))
    highest = with_odds(other, classifier).select(F.array_max("odds").alias("odds"))
    return LicenseModel(classifier, highest.approxQuantile("odds", [1 - FALSE_ALARMS], 0.0001)[0])


def with_odds(frame: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Append how much likelier each family is than other text, as logarithms in the order of FAMILIES."""
    raw = with_once(classifier.transform(with_grams(frame)), "_raw", vector_to_array("rawPrediction"))
    odds = F.transform(F.slice("_raw", 2, len(FAMILIES)), lambda r: r - F.get("_raw", F.lit(0)))
    return with_once(raw, "odds", odds).select(*map(column, frame.columns), "odds")


def passages(docs: DataFrame, model: LicenseModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every notice found: key, a hash of its paragraph, license_family, the passage as `notice`, and its certainty.

    A notice on the border of two pieces may come twice. Null and empty texts have none.
    """
    rows = docs.select(column(key).alias(key), column(text).alias("text"))
    telling = paragraphs(rows).where(F.col("paragraph").rlike(TELLING))
    parts = pieces(telling.select(F.col("row")[key].alias(key), F.xxhash64("paragraph").alias("place"), "paragraph"))
    likely = with_odds(parts.where(F.col("piece").rlike(TELLING)), model.classifier).where(F.array_max("odds") >= model.threshold)
    families = [
        F.when(
            F.get("odds", F.lit(i)) >= model.threshold,
            F.struct(
                F.lit(family).alias("license_family"),
                F.regexp_extract("piece", template(family), 0).alias("notice"),
                (1 / (1 + F.exp(-F.get("odds", F.lit(i))))).alias("certainty"),
            ),
        )
        for i, family in enumerate(FAMILIES)
    ]
    found = likely.select(key, "place", F.explode(F.array(*families)).alias("found"))
    return found.select(key, "place", "found.*").where("notice <> ''")


def notices(docs: DataFrame, model: LicenseModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per key and licence family with a notice: key, license_family, and one such passage as `notice`."""
    found = passages(docs, model, key, text).where(F.col("license_family") != PROPRIETARY)
    return found.groupBy(key, "license_family").agg(F.min("notice").alias("notice"))


def scan(docs: DataFrame, model: LicenseModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per key: its licence families in order, the number of paragraphs with one, and the least certainty.

    Documents without a notice, null and empty texts included, have no
    families, 0 paragraphs and a null certainty. Rows that share a key are one document.
    """
    confirmed = (
        passages(docs, model, key, text)
        .groupBy(key, "place", "license_family")
        .agg(F.max("certainty").alias("certainty"))
        .groupBy(key)
        .agg(
            F.array_sort(F.collect_set("license_family")).alias("licenses"),
            F.size(F.collect_set("place")).alias("n_paragraphs"),
            F.min("certainty").alias("certainty"),
        )
    )
    everyone = docs.select(column(key).alias(key)).distinct()
    return everyone.join(confirmed, key, "left").select(
        key,
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_paragraphs", F.lit(0)).cast("long").alias("n_paragraphs"),
        "certainty",
    )
