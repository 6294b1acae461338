"""Accuracy on documents that no dictionary saw, and texts that can't be told."""

from pyspark.sql import functions as F

from touchline.llm import language_id as li


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = li.document_languages(spark, folder).where("held_out")
    labelled = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL AND length(text) > 100").select("doc_id", "lang")
    right = found.join(labelled, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert found.where("score < 0 OR score > 1 OR lang_pred IS NULL").count() == 0


def test_texts_without_letters_and_ties(spark):
    rows = [(1, "the cat and the dog sat on the mat " * 20, "en"), (2, "der Hund und die Katze sind nicht hier " * 20, "de"), (3, None, "en"), (4, "123 !!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = li.fit_dictionaries(docs)
    assert sorted(dictionaries) == ["de", "en"]
    more = [(5, "", "en"), (6, "The dog and the cat", None), (6, "die Katze und der Hund " * 3000, "en"), (7, "x", None)]
    got = li.identify_language(docs.union(spark.createDataFrame(more, docs.schema)), dictionaries).collect()
    pred = [(r.doc_id, r.lang_pred, r.rejected) for r in got]
    assert pred[:6] == [(1, "en", False), (2, "de", False), (3, "und", True), (4, "und", True), (5, "und", True), (6, "en", False)]
    assert pred[6] == (6, "de", False) and pred[7][2]


def test_without_labels_nothing_is_told(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert li.fit_dictionaries(docs) == {}
    assert li.identify_language(docs, {}).first().lang_pred == "und"
    assert li.keep_identified(spark, docs.limit(0), "").count() == 0


def test_a_language_with_one_repeated_text_and_a_late_part_are_learned(spark):
    rows = [(k, "immer derselbe Satz", "de") for k in range(3000)] + [(5000, "1 " * 3000 + "the end of the text", "en")]
    dictionaries = li.fit_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert dictionaries["de"] == b"immer derselbe satz" and b"the end of the text" in dictionaries["en"]
