"""Remove passages that a document with a smaller id holds too, byte for byte.

A byte goes when it lies in a 50-byte window that also starts in an earlier
document. Windows that are equal must meet first, without every window being
shuffled. So each window is named by an anchor, its 16 bytes of smallest hash,
which equal windows share. Neighbouring windows with one anchor travel as one
string, and only when several documents hold that anchor. Where the strings of
an anchor meet, equal ones are merged, and the suffix array of the others shows
which windows they share and who holds each first.

Documents are handled in blocks of a few megabytes. One shuffle of the texts by
block serves all three steps that read them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.suffix_sorting import suffix_array
from touchline.llm.text_bytes import as_bytes, mix, prefix_hash, span_hash

MIN_BYTES = 50
ANCHOR_BYTES = 16
BLOCK_BYTES = 4 << 20
# Strings of an anchor that more documents hold are routed window by window, so that no task gets them all.
CROWDED = 20_000
# Windows looked at together, which bounds the arrays about them.
PIECE = 1 << 18

_SPAN = MIN_BYTES - ANCHOR_BYTES + 1
_PLACE_BITS = np.uint64(30)
_FOUR = np.uint64(4)


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the spans ``[start, start + size)``, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the maximal runs of true values."""
    edge = np.zeros(1, bool)
    edges = np.flatnonzero(np.concatenate([edge, marks]) != np.concatenate([marks, edge]))
    return edges[::2], edges[1::2] - edges[::2]


def _marked(size: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a span."""
    cover = np.zeros(size + 1, np.int32)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + sizes, -1)
    return np.cumsum(cover[:-1], dtype=np.int32) > 0


def anchored_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and last start of all runs of neighbouring windows with one anchor."""
    found = []
    for begin in range(0, len(data) - MIN_BYTES + 1, PIECE):
        end = min(begin + PIECE + MIN_BYTES - 1, len(data))
        prefix = prefix_hash(data[begin:end])
        places = np.arange(len(prefix) - ANCHOR_BYTES)
        grams = span_hash(prefix, places, places + ANCHOR_BYTES)
        # The leftmost of equal hashes wins, as the place fills the lower bits.
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
        width = 1
        while width < _SPAN:
            step = min(width, _SPAN - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
        # Windows must end in the document they start in.
        whole = np.ones(len(anchor) + MIN_BYTES, bool)
        inner = np.unique(offsets[np.searchsorted(offsets, begin, side="right") : np.searchsorted(offsets, end)] - begin)
        whole[_gather(np.maximum(inner - MIN_BYTES + 1, 0), np.minimum(inner, MIN_BYTES - 1))] = False
        starts = np.flatnonzero(whole[: len(anchor)])
        if len(starts):
            new = np.flatnonzero((np.diff(starts) > 1) | (np.diff(anchor[starts]) != 0)) + 1
            first, last = starts[np.concatenate([[0], new])], starts[np.concatenate([new - 1, [len(starts) - 1]])]
            found.append((grams[anchor[first]], first + begin, last + begin))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def _ordered(docs: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A block's documents in order of id and text, and their bytes: places in them mean the same in every step."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    text = docs["text"].combine_chunks() if isinstance(docs["text"], pa.ChunkedArray) else docs["text"]
    return docs, *as_bytes(text)


def _buckets(keys: np.ndarray, n: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)


def _unpack(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all rows of a binary column, and the row of each."""
    parts = [np.frombuffer(x.as_buffer(), kind) if x.is_valid else np.zeros(0, kind) for x in column]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return np.concatenate(parts) if parts else np.zeros(0, kind), rows


def _pack(groups: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The different values of ``groups`` (ascending) and, of each, the bytes of every column."""
    values, first = np.unique(groups, return_index=True)
    cuts = [*first.tolist(), len(groups)]
    return values, [[c[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for c in columns]


def _block_anchors(docs: pa.Table, buckets: int) -> pa.Table:
    """Different anchors of a block by bucket; the lowest four bits tell how often each occurs, as a power of two."""
    _, data, offsets = _ordered(docs)
    keys, counts = np.unique(anchored_windows(data, offsets)[0] >> _FOUR, return_counts=True)
    keys = keys << _FOUR | np.minimum(np.ceil(np.log2(counts)), 15).astype(np.uint64)
    values, (packed,) = _pack(_buckets(keys, buckets), keys)
    block = np.full(len(values), docs["block"][0].as_py())
    return pa.table({"bucket": values.astype(np.int64), "block": block.astype(np.int64), "keys": pa.array(packed, pa.binary())})


def _repeated_anchors(anchors: pa.Table) -> pa.Table:
    """Anchors that occur more than once, for each block that has them; the lowest bit marks crowded ones."""
    keys, rows = _unpack(anchors["keys"], np.uint64)
    _, which = np.unique(keys >> _FOUR, return_inverse=True)
    amount = np.bincount(which, 2.0 ** (keys & np.uint64(15)).astype(float))[which] if len(keys) else np.zeros(0)
    held = amount > 1
    keys = (keys >> _FOUR << _FOUR | (amount > CROWDED).astype(np.uint64))[held]
    values, (packed,) = _pack(rows[held], keys)
    return pa.table({"block": anchors["block"].take(pa.array(values)), "keys": pa.array(packed, pa.binary())})


STRINGS = "bucket long, block long, keys binary, docs binary, places binary, sizes binary, bytes binary"


def _block_strings(docs: pa.Table, anchors: pa.Table, buckets: int) -> pa.Table:
    """Strings of repeated anchors in a block, by bucket, where the smallest document holds them.

    A negative size marks another place of the string before it, whose bytes
    aren't repeated. Places where a later document of the block repeats such a
    string need no further look; they make a row without keys.
    """
    table, data, offsets = _ordered(docs)
    known = np.sort(_unpack(anchors["keys"], np.uint64)[0])
    keys, first, last = anchored_windows(data, offsets)
    at = np.minimum(np.searchsorted(known >> _FOUR, keys >> _FOUR), max(0, len(known) - 1))
    held = known[at] >> _FOUR == keys >> _FOUR if len(known) else np.zeros(len(keys), bool)
    keys, first, last, crowded = keys[held] >> _FOUR, first[held], last[held], (known[at[held]] & np.uint64(1)).astype(bool)
    prefix = prefix_hash(data)
    single = _gather(first[crowded], (last - first + 1)[crowded])
    keys = np.concatenate([mix(keys[~crowded]), span_hash(prefix, single, single + MIN_BYTES)])
    first, last = np.concatenate([first[~crowded], single]), np.concatenate([last[~crowded], single])
    in_order = np.argsort(first, kind="stable")
    keys, first, sizes = keys[in_order], first[in_order], (last - first)[in_order] + MIN_BYTES
    ids = pc.fill_null(table["doc_id"], np.iinfo(np.int64).max).to_numpy()
    docs_of = ids[np.searchsorted(offsets, first, side="right") - 1]

    _, example, which = np.unique(mix(keys + span_hash(prefix, first, first + sizes)), return_index=True, return_inverse=True)
    later = docs_of > docs_of[example][which] if len(which) else np.zeros(0, bool)
    places, spans = _runs(_marked(len(data), first[later], sizes[later]))

    # Every place needs an answer, also where the first document repeats a string; the bytes are sent once.
    sent = np.flatnonzero(~later)
    sent = sent[np.lexsort((which[sent], keys[sent]))]
    again = np.concatenate([np.zeros(1, bool), which[sent[1:]] == which[sent[:-1]]])[: len(sent)]
    values, packed = _pack(_buckets(keys[sent], buckets), keys[sent], docs_of[sent], first[sent], np.where(again, -1, 1) * sizes[sent])
    sent = sent[~again]
    cuts = [*np.searchsorted(_buckets(keys[sent], buckets), values).tolist(), len(sent)]
    # Texts in random order hardly shrink in the shuffle's own compression.
    pack = zstandard.ZstdCompressor(level=1).compress
    packed.append([pack(data[_gather(first[part], sizes[part])].tobytes()) for part in (sent[a:b] for a, b in zip(cuts, cuts[1:]))])
    block = docs["block"][0].as_py()
    values = np.append(values.astype(np.int64), block % buckets)
    rest = [b"", b"", places.tobytes(), spans.tobytes(), b""]
    columns = [pa.array([*column, more], pa.binary()) for column, more in zip(packed, rest)]
    return pa.table([pa.array(values), pa.array(np.full(len(values), block)), *columns], names=[x.split(" ")[0] for x in STRINGS.split(", ")])


def first_holders(strings: list[bytes], docs: list[int]) -> list[np.ndarray]:
    """For every window of each string, the smallest of ``docs`` (one for each string) that holds it."""
    sizes = np.array([len(s) + 1 for s in strings])
    starts = np.cumsum(sizes) - sizes
    text = np.zeros(sizes.sum(), np.int16)
    text[_gather(starts, sizes - 1)] = np.frombuffer(b"".join(strings), np.uint8) + np.int16(1)
    windows = _gather(starts, sizes - MIN_BYTES)
    holds = np.zeros(len(text), bool)
    holds[windows] = True
    order = np.array(suffix_array(text.tolist()))
    order = order[holds[order]]
    # Suffixes that begin with the same window are neighbours.
    new = np.arange(len(order)) == 0
    for k in range(MIN_BYTES):
        new[1:] |= text[order[1:] + k] != text[order[:-1] + k]
    owner = np.repeat(np.array(docs, np.int64), sizes)
    least = np.minimum.reduceat(owner[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    result = np.zeros(len(text), np.int64)
    result[order] = least
    return np.split(result[windows], np.cumsum(sizes - MIN_BYTES)[:-1])


def _held_before(data: bytes, prefix: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches (string, place in it, size) that a string of the same key and a smaller document holds too.

    The strings are all different and in order of their keys. Only stretches of
    windows that occur twice under a key need to be looked at.
    """
    counts = sizes - MIN_BYTES + 1
    window, string = _gather(starts, counts), np.repeat(np.arange(len(keys)), counts)
    _, same, amount = np.unique(mix(keys[string] + span_hash(prefix, window, window + MIN_BYTES)), return_inverse=True, return_counts=True)
    shared = amount[same] > 1
    edge = np.concatenate([[True], string[1:] != string[:-1]])
    begins = np.flatnonzero(shared & (edge | ~np.concatenate([[False], shared[:-1]])))
    closes = np.flatnonzero(shared & (np.concatenate([edge[1:], [True]]) | ~np.concatenate([shared[1:], [False]])))
    parent, begin, size = string[begins], window[begins], closes - begins + MIN_BYTES
    groups = np.flatnonzero(np.concatenate([[True], keys[parent[1:]] != keys[parent[:-1]]])) if len(parent) else parent
    found = []
    for low, high in zip(groups.tolist(), [*groups[1:].tolist(), len(parent)]):
        stretches: dict[bytes, list[int]] = {}
        for k in range(low, high):
            stretches.setdefault(data[begin[k] : begin[k] + size[k]], []).append(k)
        first = [int(docs[parent[ks]].min()) for ks in stretches.values()]
        holders = first_holders(list(stretches), first) if len(stretches) > 1 else [np.full(size[low] - MIN_BYTES + 1, first[0])]
        for ks, holder in zip(stretches.values(), holders):
            for k in ks:
                begins_at, lengths = _runs(holder < docs[parent[k]])
                shift = begin[k] - starts[parent[k]]
                found += [(parent[k], shift + a, n + MIN_BYTES - 1) for a, n in zip(begins_at.tolist(), lengths.tolist())]
    return found


def _covered(strings: pa.Table) -> pa.Table:
    """Places in each block that an earlier document repeats, from all strings of a bucket."""
    keys, rows = _unpack(strings["keys"], np.uint64)
    docs = _unpack(strings["docs"], np.int64)[0]
    keyed = np.array([len(k.as_buffer()) > 0 for k in strings["keys"]], bool)
    places, place_rows = _unpack(strings["places"], np.int64)
    sizes = _unpack(strings["sizes"], np.int64)[0]
    done = ~keyed[place_rows]
    out = [(place_rows[done], places[done], sizes[done])]
    places, sizes = places[~done], sizes[~done]
    unpack = zstandard.ZstdDecompressor().decompress
    data = b"".join(unpack(x.as_py()) for x, keep in zip(strings["bytes"], keyed) if keep)
    sent, sizes = sizes > 0, np.abs(sizes)
    starts = (np.cumsum(sizes[sent]) - sizes[sent])[np.cumsum(sent) - 1]
    prefix = prefix_hash(np.frombuffer(data, np.uint8))

    # Equal strings: all but the first document's are repeated whole.
    _, example, which = np.unique(mix(keys + span_hash(prefix, starts, starts + sizes)), return_index=True, return_inverse=True)
    least = np.full(len(example), np.iinfo(np.int64).max)
    np.minimum.at(least, which, docs)
    later = docs > least[which]
    out.append((rows[later], places[later], sizes[later]))

    # Different strings of one anchor can share a part. Anchors are taken together up to a number of windows.
    own = np.argsort(keys[example], kind="stable")
    _, group, members = np.unique(keys[example[own]], return_inverse=True, return_counts=True)
    own = own[members[group] > 1]
    picked = example[own]
    before = np.cumsum(sizes[picked]) - sizes[picked]
    new = np.flatnonzero(np.concatenate([[True], keys[picked[1:]] != keys[picked[:-1]]])) if len(own) else own
    cuts = new[np.concatenate([[True], np.diff(before[new] // PIECE) > 0])] if len(own) else own
    found = []
    for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(own)]):
        part = picked[low:high]
        held = _held_before(data, prefix, keys[part], starts[part], sizes[part], least[own[low:high]])
        found += [(own[low + k], at, size) for k, at, size in held]
    string, at, size = np.array(found, np.int64).reshape(-1, 3).T
    # What holds for a string holds wherever its first document has it.
    first = np.flatnonzero(~later)
    first = first[np.argsort(which[first], kind="stable")]
    begin, end = (np.searchsorted(which[first], string, side=side) for side in ("left", "right"))
    entry = first[_gather(begin, end - begin)]
    out.append((rows[entry], places[entry] + np.repeat(at, end - begin), np.repeat(size, end - begin)))

    rows, places, sizes = map(np.concatenate, zip(*out))
    in_order = np.argsort(rows, kind="stable")
    values, packed = _pack(rows[in_order], places[in_order].astype(np.int64), sizes[in_order].astype(np.int64))
    blocks = strings["block"].take(pa.array(values))
    return pa.table({"block": blocks, "places": pa.array(packed[0], pa.binary()), "sizes": pa.array(packed[1], pa.binary())})


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), offsets))


def _cut(docs: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    table, data, offsets = _ordered(docs)
    places, sizes = _unpack(spans["places"], np.int64)[0], _unpack(spans["sizes"], np.int64)[0]
    removed = _marked(len(data), places, sizes)
    if whole_characters:
        # Spans shrink to the characters that lie in them whole.
        inside = np.append((data & 0xC0) == 0x80, False)
        starts, sizes = _runs(removed)
        ends = starts + sizes
        for _ in range(3):
            starts, ends = starts + inside[starts], ends - inside[ends]
        removed = _marked(len(data), starts, np.maximum(ends - starts, 0))
    before = np.concatenate([[False], removed[:-1]]) if len(data) else removed
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    left = data[~removed].tobytes()
    ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - _per_text(removed, offsets))])
    kept = [left[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    return pa.table({"doc_id": table["doc_id"], "kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(offsets), "n_spans": _per_text(removed & ~before, offsets)})


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes`` (before) and ``n_spans`` removed of every row of ``docs``.

    What counts as repeated is judged on the texts as given. With
    ``whole_characters``, a character goes only when all of its bytes do, so
    ``kept`` stays valid UTF-8. A null text is empty. Rows with equal
    ``doc_id`` don't repeat each other, and a missing id comes after all others.
    Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil((total + 1) / BLOCK_BYTES)
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("long").alias("block"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    blocks = texts.groupBy("block")
    anchors = blocks.applyInArrow(lambda t: _block_anchors(t, n), "bucket long, block long, keys binary")
    repeated = anchors.groupBy("bucket").applyInArrow(_repeated_anchors, "block long, keys binary")

    def strings_of(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        return _block_strings(docs, anchors, n)

    strings = texts.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(strings_of, STRINGS)
    spans = strings.groupBy("bucket").applyInArrow(_covered, "block long, places binary, sizes binary")

    def cut(docs: pa.Table, spans: pa.Table) -> pa.Table:
        return _cut(docs, spans, whole_characters)

    return texts.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, "doc_id long, kept binary, n_bytes long, n_spans long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one holds, and the digest of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that earlier ones hold; those of which nothing is left are dropped.

    A null text becomes an empty one. Rows without an id can't be named in the
    result and stay as they are. Texts that share an id are told apart by their size.
    """
    cut = remove_repeats(docs.where("doc_id IS NOT NULL"), whole_characters=True)
    left = cut.where((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0)).dropDuplicates(["doc_id", "n_bytes"])
    left = left.select(F.col("doc_id").alias("cut_id"), F.col("n_bytes").alias("cut_size"), F.col("kept").cast("string").alias("text"))
    # The old texts stay out of the join, and numbered names keep the other columns apart from the new ones.
    others = {c: f"column_{k}" for k, c in enumerate(docs.columns) if c != "text"}
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")
    joined = docs.select(*[F.col(c).alias(name) for c, name in others.items()], size).join(
        left, (F.col(others["doc_id"]) == F.col("cut_id")) & (F.col("size") == F.col("cut_size"))
    )
    new = {c: F.col(others.get(c, "text")) for c in docs.columns}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return joined.select(*[column.alias(c) for c, column in new.items()]).union(docs.where("doc_id IS NULL"))
