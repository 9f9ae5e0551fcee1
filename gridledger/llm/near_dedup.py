"""Groups of near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles.  Each of 64 permutations
of the shingle hashes gives two signature values, the smallest and the largest, so
a signature of 128 values costs 64 evaluations.  The signature is cut into 32 bands
of four; two documents are candidates if they agree on a whole band.  Documents as
similar as 0.75 miss all bands about once in 200,000 pairs.

Candidates are not paired with each other.  In every band bucket each document meets
only the bucket's smallest ``doc_id``, its hub, and the documents of one hub are then
compared on their full sets: first with the hub, then those not yet linked to it with
everybody else.  That finds every link that joins two groups without listing pairs.
Hubs with many documents are split into blocks, which are compared block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.scratch import written
from gridledger.llm.components import component_ids
from gridledger.llm.words import chunks, sequence_hashes, split_words, stable_hashes, texts_of

SHINGLE_WORDS = 5
PERMUTATIONS = 64
BAND_VALUES = 4
#: Shingles compared at once in one task; hubs with more are split into blocks.
BLOCK_SHINGLES = 1 << 20

_FACTORS = np.random.default_rng(20240229).integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    words = split_words(texts, lower=True)
    codes, distinct = words.codes()
    hashes = stable_hashes(distinct)[codes] if len(codes) else np.empty(0, np.uint64)
    shingles = sequence_hashes(hashes, SHINGLE_WORDS)
    found = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            found.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        else:
            found.append(sequence_hashes(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return found


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band hashes for each (not empty) set."""
    if not sets:
        return np.empty((0, 2 * PERMUTATIONS // BAND_VALUES), np.int64)
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    signature = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        order = values * factor
        signature[:, k] = np.minimum.reduceat(order, starts)
        signature[:, PERMUTATIONS + k] = np.maximum.reduceat(order, starts)
    signature ^= signature >> np.uint64(31)
    bands = signature.reshape(len(sets), -1, BAND_VALUES)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_VALUES):
        keys = (keys + bands[:, :, k]) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = shingle_sets(texts_of(batch.column("text")))
        some = [i for i, s in enumerate(sets) if len(s)]
        keys = iter(band_keys([sets[i] for i in some]).tolist())
        sizes = [len(s) for s in sets]
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        bands = [next(keys) if n else [] for n in sizes]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "digest", "bands"],
        )


def links_within(ids: np.ndarray, sets: list[np.ndarray], hub: int, asking: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join everything the full comparison of ``asking`` with all documents would join.

    ``asking`` marks the documents whose own links are wanted.  The hub asks first;
    documents that it links need not ask again, as they already belong together.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held = np.zeros(codes.max() + 1, bool)
    group = np.arange(len(ids))
    found = []
    first = np.flatnonzero(ids == hub)[:1].tolist()
    for k in first + [i for i in np.flatnonzero(asking).tolist() if i not in first]:
        if first and k != first[0] and group[k] == group[first[0]]:
            continue
        own = codes[starts[k] : starts[k] + sizes[k]]
        held[own] = True
        both = np.add.reduceat(held[codes], starts, dtype=np.int64)
        held[own] = False
        near = np.flatnonzero(100 * both >= percent * (sizes + sizes[k] - both))
        for g in np.unique(group[near]):
            if g != group[k]:
                found.append((int(ids[k]), int(ids[near[group[near] == g][0]])))
        group[np.isin(group, group[near])] = group[k]
    return found


def _comparer(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sets = shingle_sets(texts_of(table.column("text").combine_chunks()))
        some = np.array([len(s) > 0 for s in sets])
        ids, asking = (table.column(c).to_numpy()[some] for c in ("id", "asking"))
        links = links_within(ids, [s for s in sets if len(s)], table.column("hub")[0].as_py(), asking, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets share ``percent`` per cent of their union;
    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks the row
    that bears it.  Texts that are null, empty or blank are linked with nothing.  Rows
    without a ``doc_id`` are linked with nothing either, have no component and are kept.
    Rows that repeat a ``doc_id`` count as one document that has the links of all of them.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = written(rows.mapInArrow(_signatures, "id long, n_shingles long, digest binary, bands array<long>"), "signatures")

    # Equal sets need one representative only; copies are linked to it.
    usable = signed.where("id is not null and n_shingles > 0")
    equal = usable.groupBy("digest").agg(F.min_by(F.struct("id", "n_shingles", "bands"), "id").alias("first"))
    first = written(equal.select("digest", "first.*"), "distinct-sets")
    copies = usable.select(F.col("id").alias("a"), "digest").join(first.select("digest", F.col("id").alias("b")), "digest")
    copies = copies.where("a <> b").select("a", "b")

    keys = first.select("id", "n_shingles", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = written(keys.join(hubs, "key").select("hub", "id", "n_shingles").distinct(), "hub-members")
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "hub").select("hub", "id", "blocks", own_block.alias("block"))
    # Few or many members: the same join, whose hot keys Spark can split.
    texts = rows.where("id is not null").hint("merge")
    compare = _comparer(percent)

    def compared(meeting: DataFrame, *block: str) -> DataFrame:
        found = meeting.join(texts, "id").groupBy("hub", *block)
        return written(found.applyInArrow(compare, "a long, b long"), "links")

    # Every block holds the hub, so that documents near it find it wherever they are.
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    places = F.when(F.col("id") == F.col("hub"), all_blocks).otherwise(F.array("block"))
    within = placed.select("hub", "id", F.explode(places).alias("block"), F.lit(True).alias("asking"))
    links = compared(within, "block").unionByName(copies)

    split = written(placed.where("blocks > 1"), "split-hubs")
    if not split.isEmpty():
        # Documents still apart from their hub also ask the hub's other blocks.
        known = component_ids(links)
        of_hub = known.select(F.col("id").alias("hub"), F.col("component_id").alias("hub_component"))
        judged = split.join(known, "id", "left").join(of_hub, "hub", "left")
        apart = judged.where(F.coalesce("component_id", "id") != F.coalesce("hub_component", "hub"))
        askers = apart.select("hub", "id", "block", F.explode(all_blocks).alias("other"), F.lit(True).alias("asking"))
        asked = split.select("hub", "id", F.col("block").alias("other")).join(apart.select("hub", "block").distinct(), "hub")
        asked = asked.select("hub", "id", "block", "other", F.lit(False).alias("asking"))
        links = links.unionByName(compared(askers.unionByName(asked).where("block <> other"), "block", "other"))

    result = signed.select("id", "n_shingles").join(component_ids(links), "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
