"""Find licences in texts: named phrases, and passages that hold a licence template.

Templates are found by an exact set-similarity join. A passage is a window of
as many words as the template has, wherever lines break. It matches when it
holds at least the template's share of its different words, and the template's
names word for word. Words are ordered from the rarest in the corpus to
the most frequent. A matching window must hold one of the template's few
rarest words (prefix filter), and enough template words must stand within a
window's length of that word (length and positional filter); only windows
around such places are compared in full. All steps are Spark SQL expressions
and joins.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Templates whose words are sent to the tasks together; more are matched in turns.
TEMPLATES_A_TURN = 1000

# Usual licence notices: label, text, names and containment. The names tell a
# licence from its relatives, which share most other words of a notice.
TEMPLATES = (
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", [], 0.8),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["Apache License", "2.0"], 0.8),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", [], 0.8),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", ["GNU General Public License", "version 3"], 0.8),
    (
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        ["GNU General Public License"],
        0.8,
    ),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["Mozilla Public License", "2.0"], 0.8),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["BY-NC"], 0.8),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", ["Attribution 4.0"], 0.8),
    ("mit-notice", "Released under the MIT License", ["MIT License"], 0.8),
)
TEMPLATE_SCHEMA = "label string, text string, names array<string>, containment double"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PHRASE = f"(?<![^ ])(?:{'|'.join(PHRASES)})(?![^ ])"


def plain_words(text: Column) -> Column:
    """The lower-case words of a text with single spaces between them; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.trim(F.regexp_replace(lower, _BETWEEN_WORDS, " "))


def count_words(words: Column) -> Column:
    """How many words stand in a string with single spaces between them."""
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1).cast("long")


def phrase_places(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``phrase_labels`` to ``docs`` for :data:`PHRASES`."""
    found = docs.withColumn("_words", plain_words(F.col("text"))).withColumn("n_words", count_words(F.col("_words")))
    # Most texts name no licence; only the others are cut at the phrases.
    has_any = F.lit(False)
    for phrase in PHRASES:
        has_any = has_any | F.contains("_words", F.lit(phrase))
    phrases = F.when(has_any, F.regexp_extract_all("_words", F.lit(_PHRASE), F.lit(0))).otherwise(F.array().cast("array<string>"))
    between = F.when(has_any, F.split("_words", _PHRASE, -1))
    found = found.withColumn("_phrases", phrases).withColumn("_between", between)
    any_found = F.size("_phrases") > 0
    label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    after = count_words(F.trim(F.element_at("_between", -1)))
    last = F.col("n_words") - after - count_words(F.try_element_at("_phrases", F.lit(-1)))
    return (
        found.withColumn("n_base", F.size("_phrases").cast("long"))
        .withColumn("first_word", F.when(any_found, count_words(F.trim(F.col("_between")[0]))))
        .withColumn("last_word", F.when(any_found, last))
        .withColumn("phrase_labels", F.array_distinct(F.transform("_phrases", lambda p: label[p])))
        .drop("_words", "_phrases", "_between")
    )


def template_matches(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``label`` and ``score`` (the largest share of the template's words) of every match.

    ``templates`` has the columns of :data:`TEMPLATE_SCHEMA`. A passage matches
    if it holds at least the share ``containment`` of the template's different
    words (null: all of them) and each of ``names`` word for word (null: none).
    Templates without a label or a word match nothing.
    """
    names = F.transform(F.coalesce("names", F.array().cast("array<string>")), plain_words)
    held = templates.select("label", plain_words(F.col("text")).alias("words"), names.alias("names"), F.coalesce("containment", F.lit(1.0)).alias("containment"))
    rows = held.where("label IS NOT NULL AND words != ''").toLocalIterator()
    found = _matches_of_turn(docs, list(islice(rows, TEMPLATES_A_TURN)))
    while turn := list(islice(rows, TEMPLATES_A_TURN)):
        found = found.unionByName(_matches_of_turn(docs, turn))
    return found.groupBy("doc_id", "text_hash", "label").agg(F.max("score").alias("score"))


def _matches_of_turn(docs: DataFrame, held: list[Row]) -> DataFrame:
    """Every match of a few templates, as often as it was found."""
    vocabulary = sorted({word for row in held for word in row["words"].split(" ")})

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split(plain_words(F.col("text")), " ").alias("words"))
    # The outer form of explode keeps Spark from splitting every text twice, to drop empty arrays first.
    counts = texts.select(F.explode_outer("words").alias("word")).where(F.col("word").isin(vocabulary)).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in counts.collect()}

    rows = []
    for row in held:
        # Rarest words first, and by name where they are equally frequent.
        ordered = sorted(set(row["words"].split(" ")), key=lambda w: (seen.get(w, 0), w))
        names = [f" {name} " for name in row["names"] if name]
        least = max(1, -int(-row["containment"] * len(ordered) // 1))
        length = len(row["words"].split(" "))
        rows += [(row["label"], ordered, names, length, least, word) for word in ordered[: len(ordered) - least + 1]]
    schema = "label string, template array<string>, names array<string>, length int, least int, word string"
    probes = docs.sparkSession.createDataFrame(rows, schema)

    # Only the words around a rare one leave the text, so that a long text isn't copied for each.
    reach, rare = max((row[-3] for row in rows), default=1), sorted({row[-1] for row in rows})

    def place(at: Column) -> Column:
        first = F.greatest(F.lit(1), at - reach + 1)
        around = F.slice("words", first, at + reach - first)
        return F.struct(F.element_at("words", at).alias("word"), (at - first + 1).alias("at"), around.alias("words"))

    places = F.filter(F.sequence(F.lit(1), F.size("words")), lambda at: F.element_at("words", at).isin(rare))
    with_rare = texts.where(F.arrays_overlap("words", F.array(*map(F.lit, rare)).cast("array<string>")))
    met = with_rare.select("doc_id", "text_hash", F.explode_outer(F.transform(places, place)).alias("met")).select("doc_id", "text_hash", "met.*")
    first = F.greatest(F.lit(1), F.col("at") - F.col("length") + 1)
    around = F.slice("words", first, F.col("at") + F.col("length") - first)
    near = met.join(F.broadcast(probes), "word").select("doc_id", "text_hash", "label", "template", "names", "length", "least", around.alias("around"))
    near = near.where(F.size(F.array_intersect("around", "template")) >= F.col("least"))

    def shared(start: Column) -> Column:
        window = F.slice("around", start, F.col("length"))
        plain = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
        named = F.forall("names", lambda name: F.contains(plain, name))
        return F.when(named, F.size(F.array_intersect(window, F.col("template")))).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("around") - F.col("length") + 1))
    verified = near.withColumn("shared", F.array_max(F.transform(starts, shared))).where("shared >= least")
    return verified.select("doc_id", "text_hash", "label", (F.col("shared") / F.size("template")).alias("score"))


def scan_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Licence phrases and templates in every row of ``docs``.

    Returns ``doc_id``, the word and phrase counts of :func:`phrase_places`,
    ``base_labels`` (of phrases) and ``labels`` (templates too), both distinct,
    sorted and joined by commas, and ``score``: the largest containment of a
    template, 1 where a phrase was found, else 0. A null text has no words.
    Repeated rows are returned each, and different texts that share an id or
    have none keep their own labels. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    matched = template_matches(docs, templates).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    matched = matched.agg(F.collect_set("label").alias("found"), F.max("score").alias("best"))
    found = F.coalesce("found", F.array().cast("array<string>"))
    phrases = phrase_places(docs.withColumn("text_hash", F.xxhash64("text"))).drop("text")
    same_text = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return phrases.join(matched, same_text, "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", F.array_sort("phrase_labels")).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("phrase_labels", found))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    templates = spark.createDataFrame(list(TEMPLATES), TEMPLATE_SCHEMA)
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), templates)
