"""Identify the language of whole texts by how well each language's dictionary compresses them.

For every language, a bounded sample of labelled texts becomes a zstandard
raw-content dictionary. Only letters count, in lower case. A text is cut into blocks, each block is compressed
once with every dictionary, and the language with the smallest total wins.
When the runner-up comes close, the decision is marked as rejected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.text_bytes import as_bytes, map_texts

UNDETERMINED = "und"
# Bounds of the labelled sample behind the dictionaries: languages, texts of each, characters of each text.
MAX_LANGUAGES = 200
SAMPLE_TEXTS = 200
SAMPLE_CHARS = 1500
# Texts are compressed in blocks, so that the dictionary counts throughout a long text.
BLOCK_BYTES = 2048
# A decision is rejected when the best dictionary saves less than this share over the second best.
MIN_MARGIN = 0.005

_LETTER = r"\p{L}"
_OTHER = r"[^\p{L}]+"


def fit_dictionaries(
    docs: DataFrame, languages: int = MAX_LANGUAGES, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS
) -> dict[str, bytes]:
    """One raw-content dictionary for each value of ``lang`` in ``docs``.

    Rows without a language or text teach nothing. The sample is drawn by a
    hash of the text, about ``texts`` rows of each language with at most
    ``chars`` characters from its start, middle and end, so its size doesn't follow the corpus. More than
    ``languages`` different labels raise ``ValueError``.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)).select("lang", "text")
    # Equal texts are drawn together, so different ones are counted.
    texts_of = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
    counts = {r["lang"]: max(1, r["n"]) for r in texts_of.limit(languages + 1).collect()}
    if len(counts) > languages:
        raise ValueError(f"more than {languages} languages are labelled")
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts / n))]), F.col("lang"))
    size, piece = F.length("text"), chars // 3
    pieces = [F.substr("text", at.cast("int"), F.lit(piece)) for at in (F.lit(1), F.floor((size - piece) / 2), size - piece + 1)]
    sampled = F.when(size <= chars, F.col("text")).otherwise(F.concat_ws(" ", *pieces))
    picked = labelled.where(draw < share).select("lang", F.lower(F.regexp_replace(sampled, _OTHER, " ")).alias("text"), draw.alias("draw"))
    # A hash bounds the sample only on average: equal texts are drawn together, so they count once.
    sample = picked.distinct().orderBy("draw", "lang", "text").limit(3 * texts * len(counts)).collect()
    held: dict[str, list[str]] = {k: [] for k in counts}
    for row in sample:
        held[row["lang"]].append(row["text"])
    return {k: "\n".join(v).encode() for k, v in sorted(held.items()) if v}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs``.

    ``score`` is the softmax share of the winner over the bits that each
    dictionary needs for an average block. A null text and one without a letter
    get ``und``, score 0 and are rejected; so does every text when there are
    no dictionaries. Equal sizes go to the language that sorts first. Other
    columns are ignored.
    """
    names = sorted(dictionaries)

    def build():
        coders = [
            zstandard.ZstdCompressor(
                level=3,
                dict_data=zstandard.ZstdCompressionDict(dictionaries[k], dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_dict_id=False,
            )
            for k in names
        ]

        def sizes(text: memoryview) -> list[int]:
            blocks = max(1, math.ceil(len(text) / BLOCK_BYTES))
            step = math.ceil(len(text) / blocks)
            cuts = [text[i : i + step] for i in range(0, len(text), step)]
            return [sum(len(coder.compress(cut)) for cut in cuts) for coder in coders]

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            data, offsets = as_bytes(pc.utf8_lower(pc.replace_substring_regex(part["text"], _OTHER, " ")))
            held = memoryview(data)
            lettered = pc.fill_null(pc.match_substring_regex(part["text"], _LETTER), False).to_numpy(zero_copy_only=False)
            pred, score, rejected = [UNDETERMINED] * len(part), np.zeros(len(part)), np.ones(len(part), bool)
            for i in np.flatnonzero(lettered) if names else ():
                found = np.array(sizes(held[offsets[i] : offsets[i + 1]]), float)
                best = int(found.argmin())
                others = np.delete(found, best)
                pred[i] = names[best]
                rejected[i] = len(others) > 0 and others.min() - found[best] < min_margin * found[best]
                blocks = max(1.0, (offsets[i + 1] - offsets[i]) / BLOCK_BYTES)
                score[i] = 1 / np.exp((found[best] - found) / blocks / 8).sum()
            return pa.record_batch({"doc_id": part["doc_id"], "lang_pred": pred, "score": score, "rejected": rejected})

        return work

    return map_texts(docs, ["doc_id", "text"], build, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out() -> Column:
    """True for the fifth of documents, by checksum of the id, that no dictionary is made from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; dictionaries come from the documents that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_language(docs, fit_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose language could be told, unchanged."""
    dictionaries = fit_dictionaries(docs.where(~held_out()))
    rejected = identify_language(docs, dictionaries).where("rejected").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
