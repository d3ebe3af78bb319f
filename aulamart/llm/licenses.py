"""Find licence notices: exact phrases, and spans that follow a known notice closely.

Every run of three words of every document is joined to the places where it stands in the
notices. A match votes for a diagonal, the distance between the two places. Words left out or
put in move the rest to a neighbouring diagonal, so neighbours are merged before a span is
checked for how much of the notice it covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.llm import text
from aulamart.session import cut_lineage
from aulamart.sources.tables import table_path

GRAM = 3
#: Diagonals this close belong to one span.
NEAR = 3
#: Least share of a notice's runs of words that a span must hold.
COVERED = 0.6

#: Phrases and the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording of common licence notices and the label each stands for.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def _hashes(texts: list[str]) -> list[np.ndarray]:
    """Word hashes of a few short texts."""
    return [text.words(part).hashes for one in texts for part in text.slices(pa.array([one]))]


def _phrase_places(phrases: dict[str, str]):
    """A function from texts to their word count and the places and labels of exact phrases."""
    wanted = list(zip(_hashes(list(phrases)), phrases.values()))

    def places(part: text.Texts) -> list[pa.Array]:
        words, n = text.words(part), len(part.bounds) - 1
        rows, starts, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [[]]
        for phrase, label in wanted:
            at = np.flatnonzero(words.hashes[:max(len(words.hashes) - len(phrase) + 1, 0)] == phrase[0])
            for i, word in enumerate(phrase):
                at = at[words.hashes[at + i] == word]
            row = np.searchsorted(words.bounds, at, "right") - 1
            inside = at + len(phrase) <= words.bounds[row + 1]
            rows.append(row[inside])
            starts.append((at - words.bounds[row])[inside])
            labels.append([label] * int(inside.sum()))
        row = np.concatenate(rows)
        order, counts = np.argsort(row, kind="stable"), np.bincount(row, minlength=n)
        return [pa.array(np.diff(words.bounds)), text.lists(np.concatenate(starts)[order], counts, pa.int64()),
                text.lists(np.array(sum(labels, []), object)[order], counts, pa.string())]

    return places


def _grams(part: text.Texts) -> list[pa.Array]:
    """A hash of each run of ``GRAM`` words, by its first word."""
    words = text.words(part)
    inside = np.ones(len(words.hashes), bool)
    for i in range(1, GRAM):
        last = words.bounds[1:] - i
        inside[last[last >= words.bounds[:-1]]] = False
    counts = np.maximum(np.diff(words.bounds) - GRAM + 1, 0)
    grams = text.window_hashes(words.hashes, GRAM)
    return [text.lists(grams[inside[:len(grams)]].view(np.int64), counts, pa.int64())]


def notice_spans(docs: DataFrame, keys: list[str], notices: list[tuple[str, str]]) -> DataFrame:
    """Spans of documents that follow a notice: ``keys``, ``label``, ``first``, ``last``, ``covered``.

    ``first`` and ``last`` are word positions from 0, ``covered`` the share of the notice's
    runs of words in the span. ``notices`` holds a few texts; only they are broadcast.
    """
    places = [(n, label, i, int(gram), len(own) - GRAM + 1)
              for n, ((label, _), own) in enumerate(zip(notices, _hashes([wording for _, wording in notices])))
              for i, gram in enumerate(text.window_hashes(own, GRAM).view(np.int64))]
    places = docs.sparkSession.createDataFrame(places, "notice int, label string, place int, gram bigint, grams int")
    of_span = [*keys, "notice", "label", "grams"]
    votes = (text.with_columns(docs, "text", keys, _grams, "runs array<bigint>")
             .select(*keys, F.posexplode("runs").alias("at", "gram")).join(F.broadcast(places), "gram")
             .groupBy(*of_span, (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places")))
    along = Window.partitionBy(*of_span).orderBy("diagonal")
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEAR, F.lit(True))
    return (votes.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(along))
            .groupBy(*of_span, "span")
            .agg(F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"),
                 (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("grams")).alias("covered"))
            .where(F.col("covered") >= COVERED).select(*keys, "label", "first", "last", "covered"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence phrases and notices of every document, one row each.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words``, ``places`` (first word of every
    phrase, from 0) with ``place_labels``, and ``spans`` of notices. Null and empty texts have
    no words and no finds. Rows that repeat both id and text each get the same finds.
    """
    keyed = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    keys = ["doc_id", "digest"]
    spans = notice_spans(keyed, keys, notices).groupBy(*keys).agg(F.collect_set(F.struct("first", "last", "label", "covered")).alias("spans"))
    spans = cut_lineage(spans, "notices").select(F.col("doc_id").alias("id"), F.col("digest").alias("of"), "spans")
    found = text.with_columns(keyed, "text", keys, _phrase_places(phrases), "n_words bigint, places array<bigint>, place_labels array<string>")
    return (found.join(spans, found.doc_id.eqNullSafe(spans.id) & (found.digest == spans.of), "left")
            .select("doc_id", "n_words", "places", "place_labels", F.coalesce("spans", F.array()).alias("spans")))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per document: licence phrases with their first and last place, all labels, and a score.

    The score is 1 where a phrase stands, else the largest share of a notice that is covered.
    """
    found = scan_licenses(spark.read.parquet(table_path(root, "documents")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    covered = F.coalesce(F.array_max(F.transform("spans", lambda s: s.covered)), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        joined(F.col("place_labels")).alias("base_labels"),
        joined(F.concat("place_labels", F.transform("spans", lambda s: s.label))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(covered).alias("score"))
