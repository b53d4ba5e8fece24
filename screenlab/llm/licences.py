"""Finding licence notices in texts with a positional index of their rarest words.

Each notice is indexed by its few words that the fewest documents have, with their
positions.  A text looks up the words it shares with the index; words that lie as far
apart as in the notice agree on where it begins.  Where most of a notice's rare words
agree, its mandatory key phrase must stand word for word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.sources.tables import read_table

NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The one letter outside ASCII whose lower case is an ASCII letter, and another one to put in its place.
KELVIN, OTHER = "\u212a", "\u00e5"
# Of a notice's rarest words, so many are indexed, and so many must agree on a place.
RARE_WORDS, AGREEING = 4, 3


@dataclass(frozen=True)
class Notice:
    """``text`` is lower-case words; all of ``key`` must occur.  A notice that is all key
    is a phrase that names the licence by itself."""

    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def is_phrase(self) -> bool:
        return self.text == self.key

    @property
    def key_start(self) -> int:
        return len(self.text[:self.text.index(self.key)].split())


def phrase(label: str, text: str) -> Notice:
    return Notice(label, text, text)


NOTICES = [
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files", "permission is hereby granted free of charge"),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
                       "http www apache org licenses license 2 0", "www apache org licenses license 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
                  "the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
                    "the free software foundation either version 3 of the license", "gnu general public license"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           "creative commons attribution noncommercial"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
]


def words_of(text: str) -> Column:
    """The words of a text, in lower case for comparison with notices."""
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit(OTHER)))
    return F.array_remove(F.split(plain, NO_WORD), "")


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def rarest_words(documents: DataFrame, notices: list[Notice]) -> list[dict[str, int]]:
    """For each notice, the words to index and their positions.  Words are ranked by the
    number of documents that have them, so the driver gets one row per notice word."""
    known = sorted({word for notice in notices for word in notice.words})
    # A plain explode would have Spark split every text once more, to skip those without such words.
    shared = documents.select(F.explode_outer(F.array_intersect(words_of("text"), strings(known))).alias("word"))
    documents_with = {row["word"]: row["count"] for row in shared.groupBy("word").count().collect()}
    index = []
    for notice in notices:
        once = [word for word in notice.words if notice.words.count(word) == 1]
        rare = sorted(once, key=lambda word: (documents_with.get(word, 0), notice.words.index(word)))[:RARE_WORDS]
        index.append({word: notice.words.index(word) for word in rare})
    return index


def places_of(notice: Notice, postings: dict[str, int]) -> Column:
    """Where the notice stands, as word numbers, and the share of its words that do so."""
    position = F.create_map(*[F.lit(x) for pair in postings.items() for x in pair])
    starts = F.filter(F.transform("hits", lambda hit: hit["at"] - F.element_at(position, hit["word"])), F.isnotnull)
    need = min(AGREEING, len(postings))
    # In order, equal starts are neighbours: so many of them agree if the last of so many is equal to the first.
    agreeing = F.transform(F.array(F.sort_array(starts)), lambda row: F.filter(
        row, lambda start, i: start == F.get(row, i + F.lit(need - 1))))[0]
    key = notice.key.split()

    def has_key(start: Column) -> Column:
        begin = start + notice.key_start
        return (begin >= 0) & (F.slice("words", F.greatest(begin, F.lit(0)) + 1, len(key)) == strings(key))

    def place(start: Column) -> Column:
        same = F.filter(strings(notice.words), lambda word, i: word == F.get("words", start + i))
        return F.struct(F.lit(notice.label).alias("label"), start.cast("long").alias("start"),
                        F.lit(notice.is_phrase).alias("is_phrase"), (F.size(same) / len(notice.words)).alias("share"))

    return F.transform(F.filter(F.array_distinct(agreeing), has_key), place)


def find_licences(documents: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """``doc_id, n_words, found``: every place where a licence notice stands in a text.

    A place has the licence's ``label``, the word number where the notice ``start``s
    (negative if the text begins within it), ``is_phrase`` for short phrases, which must
    stand as they are, and the ``share`` of the notice's words in place.  One row per
    input row, repeated ones and those without an id included; a null text is empty.
    """
    index = rarest_words(documents, notices)
    rare = sorted({word for postings in index for word in postings})
    numbered = F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    hits = F.when(F.arrays_overlap("words", strings(rare)), F.filter(numbered, lambda hit: hit["word"].isin(rare)))
    found = F.concat(*[places_of(notice, postings) for notice, postings in zip(notices, index)])
    return (documents.select("doc_id", words_of("text").alias("words"))
            .select("doc_id", "words", hits.alias("hits"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("hits").isNotNull(), found).alias("found"))
            .withColumn("found", F.coalesce("found", F.array())))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names.  ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` are about phrases only, ``labels`` about longer notices, too; ``score`` is
    the greatest share of a notice's words that the document has."""
    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    found = find_licences(read_table(spark, folder, "documents"))
    starts = F.transform("phrases", lambda place: place["start"])
    return found.withColumn("phrases", F.filter("found", lambda place: place["is_phrase"])).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda place: place["share"])), F.lit(0.0)).alias("score"))
