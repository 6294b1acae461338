"""Documents whose sets of word shingles are similar: an exact, size-aware Jaccard join.

Two sets that are similar enough share shingles among their rarest ones. How
that is used depends on a set's size. A small set has few pairs of rare
shingles, so all of them are listed, and only sets that share a whole pair
meet. A large set has too many pairs; it meets others in the lists of its
single rare shingles. The size that parts the two is the one at which both
kinds of lists together cost least.

Where sets meet, their sizes and parity sketches discard most pairs without
reading a set: the bits in which two sketches differ never outnumber the
shingles that only one of the sets holds. The pairs that survive join documents
to clusters, and every set is then sent to its cluster once and compared there
in full. Near copies that are not quite similar enough are thus never listed
pair by pair, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.text_bytes import WORD_BYTES, as_bytes, map_texts, mix, prefix_hash, slices, span_hash, spans_of
from touchline.session import checkpoint_ready

SHINGLE_WORDS = 4
PERCENT = 85
# Shingles are ordered by how often all those with the same first bits occur.
LOAD_BITS = 20
# Every list entry carries a sketch of this many bits; a set's own sketch grows with its size.
ENTRY_BITS = 256
# Up to this many differing bits it tells different sets apart, which differ in about half of them.
SHARP_BITS = 3 * ENTRY_BITS // 8
# Longer lists are split in tiles of about this many sets, compared tile by tile.
TILE = 1024
# Clusters with more shingles than this are split in tiles as well, when their sets are compared.
TILE_SHINGLES = 1 << 20
# Comparing two list entries costs this share of writing and sorting one.
COMPARISON = 0.02
# Sets above this size always use single shingles, since they have thousands of pairs.
MOST_SMALL = 400

_LANES = 8


# -- sets ----------------------------------------------------------------------


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle of ``words`` lower-cased words; a shorter text is one shingle."""
    data, offsets = as_bytes(column)
    starts, ends, rows = spans_of(data, offsets, WORD_BYTES)
    hashes = span_hash(prefix_hash(data, lower=True), starts, ends)
    total = hashes.copy()
    for k in range(1, words):
        same = rows[k:] == rows[:-k]
        total[:-k] = total[:-k] * np.uint64(0x9E3779B97F4A7C15) + np.where(same, hashes[k:], 0)
        total[-k:] *= np.uint64(0x9E3779B97F4A7C15)
    first = np.searchsorted(rows, np.arange(len(column) + 1))
    place = np.arange(len(rows))
    whole = (place + words <= first[rows + 1]) | (place == first[rows])
    return rows[whole], mix(total[whole])


def distinct_shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order: rows, hashes and where each row starts."""
    rows, hashes = shingle_hashes(column, words)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return rows, hashes, np.searchsorted(rows, np.arange(len(column) + 1))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - LOAD_BITS)).astype(np.int64)


def shingle_loads(docs: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each hash bucket occur in all texts: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << LOAD_BITS, np.int64)
        for part in slices(batches, "text"):
            held += np.bincount(_bucket(shingle_hashes(part["text"], words)[1]), minlength=len(held))
        lanes = held.reshape(-1, _LANES)
        used = np.flatnonzero(lanes.any(axis=1))
        yield pa.record_batch({"part": used, **{f"n{k}": lanes[used, k] for k in range(_LANES)}})

    names = [f"n{k}" for k in range(_LANES)]
    counted = docs.select("text").mapInArrow(count, "part long, " + ", ".join(f"{n} long" for n in names))
    found = counted.groupBy("part").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    loads = np.zeros((1 << LOAD_BITS) // _LANES * _LANES, np.int64).reshape(-1, _LANES)
    if found.num_rows:
        loads[found["part"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], axis=1)
    return loads.ravel()


def least_overlap(size, percent: int):
    """Shingles that a set must share with any set similar to it."""
    return (percent * size + 99) // 100


def parity_sketches(rows: np.ndarray, hashes: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bit string for each row: a bit is set if an odd number of the row's hashes fall on it.

    ``widths`` are powers of two of at least 8. Returns all bytes and each row's offset.
    """
    offsets = np.concatenate([[0], np.cumsum(widths)])
    place = offsets[rows] + (hashes & (widths[rows] - 1).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(place, minlength=int(offsets[-1])) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little"), offsets // 8


def sketch_widths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Bits that tell similar from different sets: at least four for each shingle in which similar sets may differ."""
    apart = 4 * (100 - percent) * 2 * sizes // (100 + percent)
    return np.maximum(ENTRY_BITS, 1 << np.ceil(np.log2(np.maximum(apart, 1))).astype(np.int64))


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    held = pa.py_buffer(np.ascontiguousarray(data)), pa.py_buffer(offsets.astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, held[1], held[0]]).cast(pa.binary())


def set_marks(docs: DataFrame, loads: np.ndarray, words: int, percent: int) -> DataFrame:
    """What is needed of each document's set to find candidates.

    ``doc_id``, ``n_shingles``, the set's identity ``set_a``, ``set_b``, its
    rarest shingles ``rare`` in one order for all sets, ``crowd`` (other sets
    in the lists of these, estimated), its ``sketch`` and a ``short`` one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(loads)
    average = int(loads.mean())

    def build():
        held = shared.value

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            rows, hashes, first = distinct_shingles(part["text"], words)
            sizes = np.diff(first)
            load = held[_bucket(hashes)]
            order = np.lexsort((load, rows))
            rank = np.arange(len(rows)) - first[rows]
            # One more than single shingles need, so that similar sets share two.
            wanted = sizes - least_overlap(sizes, percent) + 2
            rare = order[rank < wanted[rows]]
            taken = np.concatenate([[0], np.cumsum(np.minimum(sizes, wanted * (sizes > 0)))])
            others = np.concatenate([[0], np.cumsum(np.maximum(load[rare] - 2 * average - 1, 0))])
            ids = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (hashes, mix(hashes + np.uint64(1)))]
            sketch = _binary(*parity_sketches(rows, hashes, sketch_widths(sizes, percent)))
            short = _binary(*parity_sketches(rows, hashes, np.full(len(sizes), ENTRY_BITS)))
            return pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "n_shingles": sizes,
                    **{name: (total[first[1:]] - total[first[:-1]]).view(np.int64) for name, total in zip(("set_a", "set_b"), ids)},
                    "rare": pa.ListArray.from_arrays(taken.astype(np.int32), hashes[rare].view(np.int64)),
                    "crowd": others[taken[1:]] - others[taken[:-1]],
                    "sketch": sketch,
                    "short": short,
                }
            )

        return work

    schema = "doc_id long, n_shingles long, set_a long, set_b long, rare array<long>, crowd long, sketch binary, short binary"
    return map_texts(docs, ["doc_id", "text"], build, schema)


# -- lists ---------------------------------------------------------------------


def small_set_limit(sizes: list[tuple[int, int, int]], percent: int) -> int:
    """The size below which listing pairs of rare shingles is cheaper, all sets taken together.

    ``sizes`` holds (set size, number of sets, their other sets in single lists).
    """
    found = np.array(sizes, dtype=np.float64).reshape(-1, 3)
    size, sets, crowd = found.T
    single = size - least_overlap(size.astype(np.int64), percent) + 1
    pairs = single * (single + 1) / 2

    def cost(limit: int) -> float:
        small = size < limit
        # Small sets close to the limit are in single lists as well, to meet the large ones.
        listed = 100 * size >= percent * limit
        return (sets * pairs)[small].sum() + (sets * single)[listed].sum() + COMPARISON * crowd[~small].sum()

    return min(range(MOST_SMALL + 1), key=cost)


def list_entries(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """``key`` and ``node`` of every list that a set is in; two entries marked ``small`` don't meet there."""
    size = F.col("n_shingles")
    single = (size - F.floor((percent * size + 99) / 100) + 1).cast("int")
    tokens = F.slice("rare", F.lit(1), single)
    pairs = F.flatten(
        F.transform("rare", lambda x, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda y: F.xxhash64(x, y)))
    )
    small = size < limit
    # A set with no room for a neighbour of another size or content is equal to all that are similar to it.
    met = sets.where(100 * size >= percent * (size + 1))
    by_pair = met.where(small).select("node", F.lit(False).alias("small"), F.explode(pairs).alias("key"))
    by_token = met.where(100 * size >= percent * limit).select("node", small.alias("small"), F.explode(tokens).alias("key"))
    return by_pair.unionByName(by_token)


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if (up == parent).all():
            return parent
        parent = up


def differing(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles that only one of two similar sets holds, from the sum of their sizes."""
    return sizes - 2 * -(-percent * sizes // (100 + percent))


def allowed_pairs(members: dict[str, np.ndarray], percent: int, forest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each group's members that sizes and sketches allow, if they are not yet in one ``class``.

    With ``forest`` only so many that they connect the same members: at most
    one less than a group has.
    """
    # In one order for all lists, so that lists with the same members name the same pairs.
    order = np.lexsort((members["node"], members["size"], members["group"]))
    group, node, size, small, tile, held, sketch = (
        members[n][order] for n in ("group", "node", "size", "small", "tile", "class", "short")
    )
    parent = np.arange(len(node))
    found = [(parent[:0], parent[:0])]
    step, left = 1, parent
    while True:
        left = left[left + step < len(node)]
        # Members are in order of size: whoever is too small for this partner is so for all later ones.
        left = left[(group[left] == group[left + step]) & (100 * size[left] >= percent * size[left + step])]
        if not len(left):
            break
        a, b = left, left + step
        # Two small sets meet in the lists of pairs, and two sets of one tile in that tile's own list.
        meet = ~(small[a] & small[b]) & ((tile[a] == 0) | (tile[a] != tile[b])) & (held[a] != held[b])
        if forest:
            meet &= parent[a] != parent[b]
        a, b = a[meet], b[meet]
        near = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1) <= differing(size[a] + size[b], percent)
        a, b = a[near], b[near]
        if not forest:
            found.append((a, b))
        while forest and len(a):
            top, low = np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
            # One link for each tree that is hung below another.
            _, one = np.unique(top, return_index=True)
            one = one[top[one] != low[one]]
            if not len(one):
                break
            found.append((a[one], b[one]))
            parent[top[one]] = low[one]
            parent = _roots(parent)
            apart = parent[a] != parent[b]
            a, b = a[apart], b[apart]
        step += 1
    a, b = (np.concatenate([pair[k] for pair in found]) for k in (0, 1))
    return np.minimum(node[a], node[b]), np.maximum(node[a], node[b])


def in_tiles(members: DataFrame) -> DataFrame:
    """Every member once for each pair ``low``, ``high`` of its group's ``tiles`` that holds its ``own``."""
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return members.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})


def candidate_pairs(entries: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of nodes that meet in a list and may be similar.

    ``entries`` has a row for each list (``key``, ``held`` sets) and set in it:
    ``node``, ``size``, ``small``, ``class`` and its ``short`` sketch.
    """
    tile = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    lists = (
        in_tiles(entries.withColumn("tiles", F.ceil(F.col("held") / TILE)))
        .groupBy("key", "low", "high")
        .agg(F.collect_list(F.struct("node", "size", "small", "class", "short", tile.alias("tile"))).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["members"]
            flat = column.flatten()
            members = {n: flat.field(n).to_numpy(zero_copy_only=False) for n in ("node", "size", "small", "class", "tile")}
            members["group"] = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
            members["short"] = np.frombuffer(b"".join(flat.field("short").to_pylist()), np.uint64).reshape(len(flat), -1)
            a, b = allowed_pairs(members, percent, forest)
            yield pa.record_batch({"a": a, "b": b})

    return lists.mapInArrow(compare, "a long, b long").distinct()


# -- comparison ----------------------------------------------------------------


def _ends(pairs: DataFrame, of: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs with the columns of both their nodes, named ``a_...`` and ``b_...``."""
    for end in ("a", "b"):
        pairs = pairs.join(of.select(F.col("node").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns]), end)
    return pairs


def sketched_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sketches still allow them to be similar.

    Where the short sketches told enough, their verdict stands. A stricter one
    would part near copies that every list then has to name pair by pair.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limits = differing(batch["a_n_shingles"].to_numpy() + batch["b_n_shingles"].to_numpy(), percent)
            near = limits <= SHARP_BITS
            for k in np.flatnonzero(~near).tolist():
                x, y = (np.frombuffer(batch[c][k].as_buffer(), np.uint64) for c in ("a_sketch", "b_sketch"))
                width = min(len(x), len(y))
                # The halves of a longer sketch fold into the sketch with half as many bits.
                x, y = (np.bitwise_xor.reduce(v.reshape(-1, width), axis=0) for v in (x, y))
                near[k] = np.bitwise_count(x ^ y).sum() <= limits[k]
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return _ends(pairs, sets, ["n_shingles", "sketch"]).mapInArrow(compare, "a long, b long")


def spanning_links(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets, at most one less than there are sets, that connect all sets which similar ones connect.

    Set ``k`` holds the distinct ``hashes`` from ``first[k]`` to ``first[k + 1]`` and isn't empty.
    """
    sizes = np.diff(first)
    values, codes = np.unique(hashes, return_inverse=True)
    tree = np.arange(len(sizes))
    unread = np.ones(len(sizes), bool)
    found = [(tree[:0], tree[:0])]
    while True:
        # Sets of the largest tree need no reading: those outside are compared with all of them.
        wanted = np.flatnonzero(unread & (tree != np.bincount(tree).argmax()))
        if not len(wanted):
            break
        one = wanted[0]
        unread[one] = False
        held = np.zeros(len(values), np.int64)
        held[codes[first[one] : first[one + 1]]] = 1
        shared = np.add.reduceat(held[codes], first[:-1])
        similar = 100 * shared >= percent * (sizes + sizes[one] - shared)
        near = np.flatnonzero(similar & (tree != tree[one]))
        joined, place = np.unique(tree[near], return_index=True)
        found.append((np.full(len(joined), one), near[place]))
        tree[np.isin(tree, joined)] = tree[one]
    return tuple(np.concatenate([pair[k] for pair in found]) for k in (0, 1))


def similar_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of similar documents that connect all those of a cluster which similar ones connect.

    ``clusters`` has the ``root`` of each ``node`` and the ``tiles`` its cluster
    is split in. Sets are built anew from the texts of these documents only.
    """

    def build():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            _, hashes, first = distinct_shingles(part["text"], words)
            return pa.record_batch({"node": part["doc_id"], "held": _binary(hashes.view(np.uint8), first * 8)})

        return work

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            for members in batch["members"]:
                node = members.values.field("node").to_numpy()
                held = [np.frombuffer(v.as_buffer(), np.uint64) for v in members.values.field("held")]
                first = np.concatenate([[0], np.cumsum([len(v) for v in held])])
                a, b = spanning_links(np.concatenate(held), first, percent)
                found.append((node[a], node[b]))
            a, b = (np.concatenate([pair[k] for pair in found]) for k in (0, 1))
            yield pa.record_batch({"a": a, "b": b})

    texts = docs.select("doc_id", "text").join(clusters.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = map_texts(texts, ["doc_id", "text"], build, "node long, held binary").where(F.length("held") > 0)
    groups = in_tiles(sets.join(clusters, "node")).groupBy("root", "low", "high")
    members = groups.agg(F.collect_list(F.struct("node", "held")).alias("members")).select("members")
    return members.mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents link when their sets of distinct shingles share at least
    ``percent`` of a hundred of their union. ``component_id`` is the smallest
    ``doc_id`` that a chain of links leads to. A null text, an empty one or one
    without words has an empty set and is a component of its own. Repeated rows
    are returned each. Texts that share an id are linked through it, and rows
    without an id link with nothing and have no component. Other columns are ignored.
    """
    checkpoint_ready(docs.sparkSession)
    marks = set_marks(docs, shingle_loads(docs, words), words, percent).checkpoint()
    identity = ["n_shingles", "set_a", "set_b"]
    carried = ["rare", "crowd", "sketch", "short"]
    filled = marks.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one node, named by their smallest id.
    sets = filled.groupBy(*identity).agg(F.min(F.struct("doc_id", *carried)).alias("first"))
    sets = sets.select(*identity, F.col("first.doc_id").alias("node"), *[f"first.{c}" for c in carried]).checkpoint()
    sizes = sets.where(F.col("n_shingles") <= 2 * MOST_SMALL).groupBy("n_shingles").agg(F.count(F.lit(1)), F.sum("crowd"))
    limit = small_set_limit([tuple(r) for r in sizes.collect()], percent)

    entries = list_entries(sets, limit, percent)
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    short = sets.select("node", F.col("n_shingles").alias("size"), "short")
    entries = entries.join(shared, "key").join(short, "node").checkpoint()

    def near(classed: DataFrame, forest: bool) -> DataFrame:
        return sketched_pairs(candidate_pairs(classed, percent, forest), sets, percent).checkpoint()

    # First as many pairs as would connect each list, then all that are still in different clusters.
    found = near(entries.withColumn("class", F.col("node")), True)
    classes = connected_components(found).checkpoint()
    root = F.coalesce("root", "node").alias("class")
    classed = entries.join(classes, "node", "left").select(*entries.columns, root)
    clusters = connected_components(found.unionByName(near(classed, False))).checkpoint()
    held = marks.select(F.col("doc_id").alias("node"), "n_shingles").join(clusters, "node").groupBy("root")
    tiles = held.agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("tiles"))
    roots = connected_components(similar_links(docs, clusters.join(tiles, "root"), words, percent))
    named = sets.join(roots, "node", "left").select(*[F.col(c).alias(f"_{c}") for c in identity], F.coalesce("root", "node").alias("component"))
    same = [F.col(c) == F.col(f"_{c}") for c in identity]
    return marks.join(named, reduce(Column.__and__, same), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and component of similar documents for every document."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
