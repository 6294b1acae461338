"""Compress vectors to a few bytes by product quantisation, trained with resident members.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook. The codebooks come from Lloyd's rounds
on all parts. A part lives with the owner of its entry: rows are partitioned by
position, entry and a salt that spreads popular entries. In each round the
owners sum up their members in place, and only parts that have a new nearest
entry move, in the next shuffle.

A part is written once, and once more each time it moves. Tables never change:
a member counts as gone from a table when a later codebook has led it away,
which its owner finds out again from the codebooks since then.

Components are whole numbers, so all sums and distances are exact and the result
doesn't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import state_dir
from touchline.sources.fs import delete_own

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Members of one entry are spread over this many owners.
SALTS = 64
# Larger components are cut to this, so that squared distances fit 64 bits.
LARGEST = 1 << 28

_CHUNK = 4096


def whole_vectors(vectors: DataFrame, column: str, parts: int, scale: int) -> DataFrame:
    """Rows with a vector of finite components that parts divide, as ``whole``: its components in steps of 1/``scale``."""
    x = F.col(column)
    known = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    step = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v.cast("double") * scale))).cast("int"))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & (F.size(x) % parts == 0) & known).withColumn("whole", step)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry, ties to the lower one, and the squared distance to it."""
    entry, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    exact = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)) ** 2 * 4 * parts.shape[1] < 1 << 53
    for at in range(0, len(parts), _CHUNK if exact else 64):
        part = parts[at : at + (_CHUNK if exact else 64)]
        if exact:  # All terms are whole numbers that a double holds exactly.
            cross = part.astype(np.float64) @ book.T.astype(np.float64)
            found = (part**2).sum(axis=1)[:, None] + (book**2).sum(axis=1)[None, :] - 2 * cross
        else:
            found = ((part[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
        best = found.argmin(axis=1)
        entry[at : at + len(part)] = best
        distance[at : at + len(part)] = found[np.arange(len(part)), best]
    return entry, distance


# A part, or with ``members`` above 0 the sum of so many parts, and the owner it belongs to.
_SCHEMA = "position int, entry int, salt int, members long, part array<long>"


def _rows(position, entry: np.ndarray, part: np.ndarray, members=0) -> pa.RecordBatch:
    offsets = np.arange(len(part) + 1, dtype=np.int32) * part.shape[1]
    return pa.record_batch(
        {
            "position": np.broadcast_to(np.asarray(position, np.int32), len(part)),
            "entry": entry.astype(np.int32),
            "salt": (np.arange(len(part)) % SALTS).astype(np.int32),
            "members": np.broadcast_to(np.asarray(members, np.int64), len(part)),
            "part": pa.ListArray.from_arrays(offsets, np.ascontiguousarray(part).ravel()),
        }
    )


def _first_owners(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Every part of the column ``whole`` with its nearest entry."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch["whole"], parts * width)
            for position in range(parts):
                part = whole[:, position * width : (position + 1) * width]
                yield _rows(position, nearest(part, books[position])[0], part)

    return vectors.select("whole").mapInArrow(run, _SCHEMA)


def settle(members: DataFrame, since: list[np.ndarray], shape: tuple[int, int, int]) -> DataFrame:
    """What becomes of the members of a table under the codebooks ``since`` they arrived.

    Those that the last codebook is the first to lead to another entry are
    returned as parts of that entry. Those that stay are returned as sums, one
    for each entry and task.
    """
    parts, entries, width = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = np.zeros(shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            positions, owners = (batch[c].to_numpy() for c in ("position", "entry"))
            values = _matrix(batch["part"], width)
            for position in np.unique(positions).tolist():
                here = np.flatnonzero(positions == position)
                for k, books in enumerate(since, start=1):
                    now = nearest(values[here], books[position])[0]
                    gone = now != owners[here]
                    if k == len(since):
                        yield _rows(position, now[gone], values[here[gone]])
                    here = here[~gone]
                np.add.at(sums[position], owners[here], values[here])
                held[position] += np.bincount(owners[here], minlength=entries)
        position, entry = np.nonzero(held)
        yield _rows(position, entry, sums[position, entry], held[position, entry])

    return members.select("position", "entry", "part").mapInArrow(run, _SCHEMA)


def updated(books: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Codebooks with every entry that has members replaced by their mean, rounded down."""
    width = [F.sum(F.col("part")[k]).alias(f"c{k}") for k in range(books.shape[2])]
    total = sums.groupBy("position", "entry").agg(F.sum("members").alias("members"), *width).toArrow()
    new = books.copy()
    if total.num_rows:
        summed = np.stack([c.to_numpy() for c in total.columns[3:]], axis=1)
        new[total["position"].to_numpy(), total["entry"].to_numpy()] = summed // total["members"].to_numpy()[:, None]
    return new


def train_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (position, entry, component) after ``rounds`` updates of ``first`` from the column ``whole``."""
    spark = vectors.sparkSession
    folder = state_dir(spark, "codebooks")
    books, tables, stayed = [first], [], None
    arriving = _first_owners(vectors, first)
    for k in range(rounds):
        arriving.repartition("position", "entry", "salt").write.parquet(f"{folder}/members-{k}")
        tables.append(spark.read.parquet(f"{folder}/members-{k}"))
        sums = settle(tables[k], [], first.shape)
        books.append(updated(books[k], sums if stayed is None else sums.unionByName(stayed)))
        if k + 1 < rounds:
            # The members of table n arrived under codebook n and have met all later ones since.
            moves = [settle(table, books[n + 1 :], first.shape) for n, table in enumerate(tables)]
            reduce(DataFrame.unionByName, moves).write.parquet(f"{folder}/round-{k}")
            settled = spark.read.parquet(f"{folder}/round-{k}")
            arriving, stayed = settled.where("members = 0"), settled.where("members > 0")
    delete_own(spark, folder)
    return books[-1]


def encode_vectors(vectors: DataFrame, books: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep``, ``code`` (two hexadecimal digits for each part) and ``error`` (squared distance) of each vector."""
    parts, _, width = books.shape
    digits = np.array([f"{k:02x}" for k in range(ENTRIES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch["whole"], parts * width)
            code, error = np.full(len(whole), "", "U1"), np.zeros(len(whole), np.int64)
            for position in range(parts):
                entry, distance = nearest(whole[:, position * width : (position + 1) * width], books[position])
                code = np.char.add(code, digits[entry])
                error += distance
            yield pa.record_batch({**{c: batch[c] for c in keep}, "code": pa.array(code.tolist(), pa.string()), "error": error})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*keep).schema]
    return vectors.select(*keep, "whole").mapInArrow(run, ", ".join([*fields, "code string", "error long"]))


def compress_vectors(vectors: DataFrame, column: str = "embedding", parts: int = PARTS, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every vector.

    The codebooks start as the vectors of the 256 smallest ids (fewer if there
    are not so many). ``label_error`` is the error of all vectors of the same
    ``label``, null labels together. Rows are dropped whose vector is null or
    empty, holds a null or non-finite component, can't be cut into ``parts`` equal
    parts or has another length than that of the smallest id. Repeated rows
    count each, ids may be null, and other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors.select("vec_id", "label", column), column, parts, scale).drop(column)
    order = F.asc_nulls_last("vec_id"), F.asc("whole")
    smallest = kept.orderBy(*order).limit(1).select(F.size("whole")).collect()
    if not smallest:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    kept = kept.where(F.size("whole") == smallest[0][0])
    start = np.array([r.whole for r in kept.orderBy(*order).limit(ENTRIES).select("whole").collect()], np.int64)
    books = train_codebooks(kept, np.stack(np.split(start, parts, axis=1)), rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    coded = encode_vectors(kept, books, ["vec_id", "label"])
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
