"""Exact similarity join of documents on their word shingles.

Sets that share most of their shingles have one in common among their first ones, whatever
the order, so only the first few of each set are looked up.  Shingles found in many
documents come last in that order: a widespread passage then brings few documents together.

Documents that meet under a shingle are sorted into tiles of about the same size.  Every set
has a bitmap of its hashed shingles.  Bits that only one of two bitmaps has stand for
shingles that the other set lacks, which bounds what both can share, so that most documents
of a tile drop out before their texts are fetched.  Those left are intersected as sorted
arrays.  Pairs that are known to belong together are not compared again, so a family of
copies costs one comparison each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.scratch import written
from gridledger.llm.components import component_ids
from gridledger.llm.near_dedup import shingle_sets
from gridledger.llm.words import chunks, texts_of

#: Shingles in a tile; documents that meet under one shingle and have more are put into several tiles.
TILE_SHINGLES = 1 << 19
#: A shingle is widespread if this share of the documents holds it.
WIDESPREAD = 1 / 2000
#: Documents of a tile that are compared by their bitmaps at once; fuller tiles go straight to the exact comparison.
TILE_DOCUMENTS = 1 << 14
#: Text bytes among which widespread shingles are first looked for.
COUNTED_BYTES = 16 << 20


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and bitmap of each document's set.

    Shingles that may be widespread stand beside a document for every ``COUNTED_BYTES`` of
    text, with the number of documents that hold them there.
    """
    held: list[np.ndarray] = []
    size = 0

    def rows(ids: pa.Array, sets: list[np.ndarray], last: bool) -> pa.RecordBatch:
        nonlocal held, size
        often = [np.empty(0, np.int64)] * 2
        if held and (last or size >= COUNTED_BYTES):
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            kept = n >= max(4, len(held) * WIDESPREAD)
            often = [shingles[kept].view(np.int64), n[kept]]
            held, size = [], 0
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        lists = [pa.array([x] + [[]] * (len(sets) - 1), pa.list_(pa.int64())) for x in often]
        bits = [bitmap(s).tobytes() for s in sets]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(bits, pa.binary()), *lists],
            ["id", "n_shingles", "digest", "bits", "often", "documents"],
        )

    waiting = None
    for batch in chunks(batches):
        if waiting:
            yield rows(*waiting, False)
        texts = texts_of(batch.column("text"))
        waiting = batch.column("id"), shingle_sets(texts)
        held += waiting[1]
        size += texts.nbytes
    if waiting:
        yield rows(*waiting, True)


def _prefixes(percent: int, widespread: np.ndarray, counts: np.ndarray):
    """The shingles under which each document is looked up."""

    def first(shingles: np.ndarray) -> np.ndarray:
        wanted = len(shingles) - -(-percent * len(shingles) // 100) + 1
        place = np.minimum(np.searchsorted(widespread, shingles), max(len(widespread) - 1, 0))
        known = widespread[place] == shingles if len(widespread) else np.zeros(len(shingles), bool)
        found = shingles[~known][:wanted]
        if len(found) < wanted:
            rest = shingles[known]
            found = np.append(found, rest[np.argsort(counts[place[known]], kind="stable")][: wanted - len(found)])
        return found.view(np.int64)

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = shingle_sets(texts_of(batch.column("text")))
            keys = [first(s) for s in sets if len(s)]
            ids = batch.column("id").to_numpy()[[len(s) > 0 for s in sets]]
            yield pa.RecordBatch.from_arrays([np.concatenate([*keys, np.empty(0, np.int64)]), np.repeat(ids, [len(k) for k in keys])], ["key", "id"])

    return look


def _meeting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted keys and ids: all ids of a key that several have, each with the key's first id."""
    key, hub, alone = None, None, True
    for batch in batches:
        keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        hubs = np.repeat(ids[starts], sizes)
        others = np.repeat(sizes > 1, sizes)
        if keys[0] == key:  # the last key of the batch before goes on
            hubs[: sizes[0]], others[: sizes[0]] = hub, True
            if alone:
                hubs, ids, others = np.append(hubs, hub), np.append(ids, hub), np.append(others, True)
        alone = sizes[-1] == 1 and not (len(sizes) == 1 and keys[0] == key)
        key, hub = keys[-1], hubs[len(keys) - 1]
        pairs = np.unique(np.stack([hubs[others], ids[others]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["hub", "id"])


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Hashed shingles as bits, two or more for each; the number of bits is a power of two."""
    bits = 1 << max(8, math.ceil(math.log2(2 * max(len(shingles), 1))))
    marks = np.zeros(bits, bool)
    marks[shingles & np.uint64(bits - 1)] = True
    return np.packbits(marks).view(np.uint64)


def bitmaps(rows: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as one array; longer ones are folded to the length of the shortest."""
    width = min(map(len, rows))
    return np.stack([np.bitwise_or.reduce(r.reshape(-1, width)) for r in rows])


def most_common(maps: np.ndarray, sizes: np.ndarray, k: int, others: np.ndarray) -> np.ndarray:
    """No fewer shingles than set ``k`` shares with each of ``others``, by their bitmaps."""
    own = sizes[k] - np.bitwise_count(maps[k] & ~maps[others]).sum(1, dtype=np.int64)
    return np.minimum(own, sizes[others] - np.bitwise_count(maps[others] & ~maps[k]).sum(1, dtype=np.int64))


def possible(sizes: np.ndarray, maps: np.ndarray, percent: int) -> np.ndarray:
    """Which sets (in order of size) may have a partner among the others, by their bitmaps."""
    found = np.zeros(len(sizes), bool)
    for k in range(len(sizes)):
        if not found[k]:
            others = _near_sizes(sizes, k, percent)
            bound = most_common(maps, sizes, k, others)
            partners = others[(100 * bound >= percent * (sizes[k] + sizes[others] - bound)) & (others != k)]
            found[partners] = True
            found[k] = len(partners) > 0
    return found


def _near_sizes(sizes: np.ndarray, k: int, percent: int) -> np.ndarray:
    """Sets of other sizes than these share too little with set ``k``, whatever they hold."""
    return np.arange(*np.searchsorted(sizes, [-(-percent * sizes[k] // 100), 100 * sizes[k] // percent + 1]))


def _sieve(percent: int):
    def sieve(table: pa.Table) -> pa.Table:
        table = table.sort_by("n_shingles")
        maps = bitmaps([np.frombuffer(b, np.uint64) for b in table.column("bits").to_pylist()])
        return table.select(["hub", "id"]).filter(pa.array(possible(table.column("n_shingles").to_numpy(), maps, percent)))

    return sieve


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Values in both sorted arrays."""
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def tile_links(ids: np.ndarray, sets: list[np.ndarray], asking: np.ndarray, hub: int, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets that any chain of links from the ``asking`` ones joins; the ``hub`` asks first."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, asking, sets = ids[order], sizes[order], asking[order], [sets[i] for i in order]
    maps = bitmaps([bitmap(s) for s in sets])
    group = np.arange(len(ids))
    links = []
    askers = np.flatnonzero(asking)
    for k in askers[np.argsort(ids[askers] != hub, kind="stable")].tolist():
        others = _near_sizes(sizes, k, percent)
        others = others[group[others] != group[k]]
        bound = most_common(maps, sizes, k, others)
        for j in others[100 * bound >= percent * (sizes[k] + sizes[others] - bound)].tolist():
            if group[j] != group[k]:
                both = _common(sets[k], sets[j])
                if 100 * both >= percent * (sizes[k] + sizes[j] - both):
                    links.append((int(ids[k]), int(ids[j])))
                    group[group == group[j]] = group[k]
    return links


def _comparer(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sets = shingle_sets(texts_of(table.column("text").combine_chunks()))
        some = np.array([len(s) > 0 for s in sets])
        ids, asking = (table.column(c).to_numpy()[some] for c in ("id", "asking"))
        links = tile_links(ids, [s for s in sets if len(s)], asking, table.column("hub")[0].as_py(), percent) if some.any() else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _size_band(percent: int):
    """Linked sets are of the same band or of neighbouring ones; bands are a little wider than that takes, for rounding."""
    return F.floor(F.log("n_shingles") / (1.001 * math.log(100 / percent))).cast("int")


def _sieved(members: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The members of each hub that may have a link to another one, by tiles of two neighbouring bands."""
    placed = members.withColumn("tile", F.explode(F.array(_size_band(percent), _size_band(percent) - 1)))
    full = placed.groupBy("hub", "tile").agg(F.count("*").alias("n")).where("n > 1")
    placed = placed.join(full, ["hub", "tile"])
    few = placed.where(F.col("n") <= TILE_DOCUMENTS).select("hub", "tile", "id", "n_shingles").join(signed.select("id", "bits"), "id")
    found = few.groupBy("hub", "tile").applyInArrow(_sieve(percent), "hub long, id long")
    found = found.unionByName(placed.where(F.col("n") > TILE_DOCUMENTS).select("hub", "id"))
    return found.distinct().join(members, ["hub", "id"])


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """The members of each hub with their ``band`` of sizes and ``part``; a hub with few shingles is one tile."""
    members = members.withColumn("size_band", _size_band(percent))
    loads = members.groupBy("hub", "size_band").agg(F.sum("n_shingles").alias("load"))
    whole = loads.groupBy("hub").agg((F.sum("load") > TILE_SHINGLES).alias("split"))
    tiles = loads.join(whole, "hub").select("hub", "size_band", "split", F.ceil(F.col("load") / TILE_SHINGLES).alias("parts"))
    placed = members.join(tiles, ["hub", "size_band"])
    return placed.select(
        "hub", "id", "split", F.when(F.col("split"), F.col("size_band")).otherwise(0).alias("band"),
        F.when(F.col("split"), F.pmod(F.xxhash64("id"), F.col("parts"))).otherwise(F.lit(0)).cast("int").alias("part"),
    )


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of five-word shingles share ``percent`` per cent of their
    union; ``component_id`` is the smallest ``doc_id`` that links reach.  No link between two
    components is missed.  Shorter texts are one shingle; null, empty and blank ones have none
    and are linked with nothing.  Rows without ``doc_id`` are linked with nothing and have no
    component.  Rows that repeat a ``doc_id`` count as one document with the links of all.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = written(rows.mapInArrow(_signed, "id long, n_shingles long, digest binary, bits binary, often array<long>, documents array<long>"), "signed-sets")
    often = signed.where(F.size("often") > 0).select(F.explode(F.arrays_zip("often", "documents")).alias("x")).groupBy("x.often").agg(F.sum("x.documents").alias("n"))
    # No more than the mean set size divided by WIDESPREAD.
    often = often.where(F.col("n") >= signed.count() * WIDESPREAD).collect()
    shingles, counts = np.array([r.often for r in often], np.int64).view(np.uint64), np.array([r.n for r in often], np.int64)
    order = np.argsort(shingles)

    # One document stands for all with the same set; the others are linked to it.
    usable = signed.where("id is not null and n_shingles > 0")
    first = written(usable.groupBy("digest").agg(F.min_by(F.struct("id", "n_shingles", "bits"), "id").alias("first")).select("digest", "first.*"), "distinct-sets")
    copies = usable.select(F.col("id").alias("a"), "digest").join(first.select("digest", F.col("id").alias("b")), "digest")
    links = copies.where("a <> b").select("a", "b")

    # All that share a shingle meet under the smallest id among them.
    keys = rows.where("id is not null").mapInArrow(_prefixes(percent, shingles[order], counts[order]), "key long, id long")
    met = keys.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_meeting, "hub long, id long").distinct()
    members = written(met.join(first.select("id", "n_shingles"), "id").select("hub", "id", "n_shingles"), "hub-members")
    members = _sieved(members, first, percent)
    placed = written(_tiles(members, percent), "tiles")
    texts = rows.where("id is not null").hint("merge")
    compare = _comparer(percent)

    def compared(meeting: DataFrame, *tile: str) -> DataFrame:
        return written(meeting.join(texts, "id").groupBy("hub", *tile).applyInArrow(compare, "a long, b long"), "links")

    # The hub is in all of its tiles, so that documents near it find it wherever they are.
    tile = F.struct("band", "part").alias("tile")
    own = placed.select("hub", "id", tile, F.lit(True).alias("asking"))
    split = placed.where("split")
    guests = split.select("hub", tile).distinct().join(split.where("id = hub").select("hub", tile.alias("home")), "hub").where("tile <> home")
    links = links.unionByName(compared(own.unionByName(guests.select("hub", F.col("hub").alias("id"), "tile", F.lit(True).alias("asking"))), "tile"))

    if not split.isEmpty():
        # Documents still apart from their hub ask the other tiles with sets of about their size.
        known = component_ids(links)
        of_hub = known.select(F.col("id").alias("hub"), F.col("component_id").alias("hub_component"))
        judged = split.select("hub", "id", "band", tile).join(known, "id", "left").join(of_hub, "hub", "left")
        apart = judged.where(F.coalesce("component_id", "id") != F.coalesce("hub_component", "hub")).select("hub", "id", "band", "tile")
        tiles = split.select("hub", "band", tile.alias("other")).distinct()
        near = F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band")
        askers = written(apart.select("hub", "id", "tile", near).join(tiles, ["hub", "band"]).where("tile <> other").drop("band"), "askers")
        asked = split.select("hub", "id", tile.alias("other")).join(askers.select("hub", "tile", "other").distinct(), ["hub", "other"])
        both = askers.withColumn("asking", F.lit(True)).unionByName(asked.withColumn("asking", F.lit(False)))
        links = links.unionByName(compared(both, "tile", "other"))

    result = signed.select("id", "n_shingles").join(component_ids(links), "id", "left")
    return result.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
