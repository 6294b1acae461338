"""Phrases and templates against plain Python."""

import random
import re

import pytest

from touchline.llm import license_scan as ls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_phrases(text):
    words, places, labels = words_of(text), [], set()
    for phrase, label in ls.PHRASES.items():
        want = phrase.split(" ")
        here = [i for i in range(len(words)) if words[i : i + len(want)] == want]
        places += here
        labels |= {label} if here else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def holds(words, name):
    return f" {name} " in f" {' '.join(words)} "


def plain_templates(text, templates):
    found, words = set(), words_of(text)
    for label, template, names, share in templates:
        notice = words_of(template)
        want, names = set(notice), [" ".join(words_of(name)) for name in names]
        windows = [words[k : k + len(notice)] for k in range(max(1, len(words) - len(notice) + 1))]
        if any(len(want & set(w)) >= share * len(want) and all(holds(w, name) for name in names) for w in windows):
            found.add(label)
    return found


def test_every_count_and_label_matches_plain_python(spark):
    rng = random.Random(8)
    pieces = ["MIT", "License", "licensé", "CC", "by", "BY-NC", "GNU General", "Public License", "apache", "the", "under", "Released", "\n", ",", "K", "İ", "4.0", "3", "version", "work is licensed", "this"]
    texts = [None, "", " \n", "mit license", "MIT License MIT License", "xmit license", "CC-BY 4.0", "\n".join(t for _, t, *_ in ls.TEMPLATES)]
    texts += [rng.choice([" ", " ", "-", "\n"]).join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [" ".join(w for w in template.split() if rng.random() < 0.85) for _, template, *_ in ls.TEMPLATES for _ in range(12)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, labels string")
    templates = spark.createDataFrame(list(ls.TEMPLATES), ls.TEMPLATE_SCHEMA)
    got = {r.doc_id: r for r in ls.scan_licenses(docs, templates).collect()}
    for k, text in enumerate(texts):
        r, base = got[k], plain_phrases(text)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base, text
        both = plain_templates(text, ls.TEMPLATES) | set(filter(None, base[4].split(",")))
        assert r.labels == ",".join(sorted(both)), text
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(both)


def template_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    templates = spark.createDataFrame(list(ls.TEMPLATES), ls.TEMPLATE_SCHEMA)
    found = {k: set() for k in range(len(texts))}
    for row in ls.template_matches(docs, templates).collect():
        found[row.doc_id].add(row.label)
    return list(found.values())


def test_wrapped_notices_are_found(spark):
    # Notices as source files carry them, with comment signs and line breaks; the text around them is made up.
    mit = """Copyright (c) 2020 A. Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file */"""
    assert template_labels(spark, [mit, bsd, mpl]) == [{"mit-grant"}, {"bsd"}, {"mpl-2.0"}]


def test_related_licences_are_told_apart(spark):
    scattered = "The films were released late. " + "It went on and on " * 20 + "under the new rules, without a license."
    texts = [
        "Licensed under CC BY 4.0",
        "Released under the BSD License",
        "Released under the Apache License",
        scattered,
        "This work is licensed under the GNU General Public License, version 2",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ]
    assert template_labels(spark, texts) == [set()] * len(texts)
    assert template_labels(spark, ["Licensed under CC BY-NC 3.0", "under the MIT License"]) == [{"cc-by-nc"}, {"mit-notice"}]


def test_each_template_sets_its_own_share_and_names(spark):
    docs = spark.createDataFrame([(1, "free for all good uses"), (2, "Free for\nall private uses!")], "doc_id long, text string")
    text = "free for all private uses"
    templates = spark.createDataFrame([("whole", text, None, None), ("most", text, [], 0.8), ("named", text, ["Private"], 0.8), ("none", " ", [], 0.8)], ls.TEMPLATE_SCHEMA)
    found = {(r.doc_id, r.label, r.score) for r in ls.template_matches(docs, templates).collect()}
    assert found == {(1, "most", 0.8), (2, "most", 1.0), (2, "whole", 1.0), (2, "named", 1.0)}


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "Licensed under CC BY-NC 3.0"), (2, "nothing")], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "sample", lambda *args, **kw: pytest.fail("only some of the texts were counted"))
    found = ls.template_matches(docs, spark.createDataFrame(list(ls.TEMPLATES), ls.TEMPLATE_SCHEMA))
    assert [(r.doc_id, r.label) for r in found.collect()] == [(1, "cc-by-nc")]


def test_many_templates_are_matched_in_turns(spark, monkeypatch):
    monkeypatch.setattr(ls, "TEMPLATES_A_TURN", 2)
    docs = spark.createDataFrame([(1, "\n".join(t[1] for t in ls.TEMPLATES))], "doc_id long, text string")
    found = ls.template_matches(docs, spark.createDataFrame(list(ls.TEMPLATES), ls.TEMPLATE_SCHEMA))
    assert sorted(r.label for r in found.collect()) == sorted(t[0] for t in ls.TEMPLATES)


def test_texts_without_an_id_or_with_the_same_keep_their_own_labels(spark):
    docs = spark.createDataFrame([(None, "Licensed under CC BY-NC 3.0"), (1, "Licensed under CC BY-NC 3.0"), (1, "nothing"), (None, None)], "doc_id long, text string")
    found = ls.scan_licenses(docs, spark.createDataFrame(list(ls.TEMPLATES), ls.TEMPLATE_SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.labels) for r in found) == [("1", ""), ("1", "cc-by,cc-by-nc"), ("None", ""), ("None", "cc-by,cc-by-nc")]


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "MIT License"), (1, "MIT License")], "doc_id long, text string")
    none = spark.createDataFrame([], ls.TEMPLATE_SCHEMA)
    assert [r.labels for r in ls.scan_licenses(docs, none).collect()] == ["mit", "mit"]
    assert ls.scan_licenses(docs.limit(0), none).count() == 0


def test_the_plan_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "MIT License")], "doc_id long, text string")
    plan = ls.scan_licenses(docs, spark.createDataFrame(list(ls.TEMPLATES), ls.TEMPLATE_SCHEMA))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text
