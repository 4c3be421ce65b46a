"""Near-duplicate groups from MinHash signatures, found by a multi-index Hamming join."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.llm.common import kept_rows, row_key, saved, text_of
from quaystar.llm.encoding import slices

# A signature has 11 chunks of 6 symbols of 16 bits. If two differ in at most 21 symbols, some chunk
# has at most one difference, so the chunk without one of its symbols is equal in both.
CHUNKS, CHUNK_SYMBOLS = 11, 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# Sets that are 0.8 alike agree in 53 of the 66 symbols on average; under 35 is out of reach.
LEAST_EQUAL = 35
BLOCK = 2000
PARITY_BYTES = 128
SIGNATURE_BYTES = 2 * SYMBOLS + PARITY_BYTES
# The ids of a key that are smallest after these bits are flipped are its hubs.
HUB_MASKS = (0, (1 << 62) - 1, 0x1555555555555555)
_MULTIPLIERS = np.random.default_rng(20240229).integers(0, 1 << 63, (3, SYMBOLS), dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Per text the sorted 64-bit hashes of its distinct runs of ``words`` words.

    A text with fewer words is one shingle, one without words has none. A to Z count as a to z.
    """
    texts = pa.array(texts.to_pylist(), pa.large_string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    dictionary = np.array(coded.dictionary.to_pylist(), object)
    hashes = pd.util.hash_array(dictionary, categorize=False) if len(dictionary) else np.zeros(0, np.uint64)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    filled = (dictionary != "")[codes] if len(codes) else np.zeros(0, bool)
    offsets = np.concatenate([[0], np.cumsum(filled)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    flat = hashes[codes[filled]]
    rolled = np.zeros(max(0, len(flat) - words + 1), np.uint64)
    for k in range(words):
        rolled += flat[k:k + len(rolled)] * _MULTIPLIERS[0][k]
    rolled = _mixed(rolled)
    out = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if stop - start >= words:
            out.append(np.unique(rolled[start:stop - words + 1]))
        elif stop > start:
            whole = (flat[start:stop] * _MULTIPLIERS[0][:stop - start]).sum(dtype=np.uint64) + np.uint64(stop - start)
            out.append(_mixed(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits for each set: bit k tells whether an odd number of its hashes fall on k.

    A shingle that only one of two sets has flips one bit, so two rows never differ in more bits than
    the sets do in shingles.
    """
    bits = 8 * PARITY_BYTES
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = row * bits + (np.concatenate(sets) & np.uint64(bits - 1)).astype(np.int64)
    odd = (np.bincount(places, minlength=len(sets) * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(len(sets), bits), axis=1)


def unpacked(column: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, parity words) of signatures as stored."""
    rows = np.frombuffer(b"".join(column), np.uint8).reshape(-1, SIGNATURE_BYTES)
    return rows[:, :2 * SYMBOLS].copy().view(np.uint16), rows[:, 2 * SYMBOLS:].copy().view(np.uint64)


def may_be_alike(a: tuple, b: tuple, percent: int) -> np.ndarray:
    """Which pairs (symbols, parity words, set sizes) are within the signature distance and can share enough."""
    most_different = (a[2] + b[2]) * (100 - percent) // (100 + percent)
    apart = np.bitwise_count(a[1] ^ b[1]).sum(axis=1, dtype=np.int64)
    return (apart <= most_different) & ((a[0] == b[0]).sum(axis=1) >= LEAST_EQUAL)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit symbols for each set; sets must not be empty."""
    flat = np.concatenate(sets)
    values = (flat >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), SYMBOLS), np.uint16)
    for k in range(SYMBOLS):
        hashed = values * np.uint32(_MULTIPLIERS[1][k] & np.uint64(0xFFFFFFFF)) + np.uint32(_MULTIPLIERS[2][k] >> np.uint64(32))
        out[:, k] = np.minimum.reduceat(hashed, starts) & np.uint32(0xFFFF)
    return out


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """The keys of every signature: each chunk without one of its symbols."""
    wide = symbols.astype(np.uint64).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
    terms = _mixed(wide * _MULTIPLIERS[0][:SYMBOLS].reshape(CHUNKS, CHUNK_SYMBOLS) + _MULTIPLIERS[1][:SYMBOLS].reshape(CHUNKS, CHUNK_SYMBOLS))
    without = terms.sum(axis=2, keepdims=True) - terms + _MULTIPLIERS[2][:SYMBOLS].reshape(CHUNKS, CHUNK_SYMBOLS)
    return _mixed(without).reshape(len(symbols), SYMBOLS).view(np.int64)


def signed_documents(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, digest, signature): digest is equal for equal shingle sets, null for empty ones."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                sets = shingle_sets(texts, words)
                filled = [s for s in sets if len(s)]
                rows = zip(signatures(filled), parities(filled)) if filled else iter(())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)), batch.column("row_key").slice(first, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([b"".join(x.tobytes() for x in next(rows)) if len(s) else None for s in sets], pa.binary()),
                ], names=["doc_id", "row_key", "n_shingles", "digest", "signature"])

    return _texts(docs).mapInArrow(sign, "doc_id long, row_key string, n_shingles long, digest binary, signature binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("row_key"), F.col("text").cast("string").alias("text"))


def _text_key() -> Column:
    return row_key(F.sha2(text_of("text"), 256))


def _keys(classes: DataFrame) -> DataFrame:
    """(id, key): the chunk keys of each class."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                symbols, _ = unpacked(batch.column("signature").to_pylist())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(batch.column("id").to_numpy(), SYMBOLS)), pa.array(chunk_keys(symbols).ravel())], names=["id", "key"])

    return classes.select("id", "signature").mapInArrow(keys, "id long, key long")


def _full_sets(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of the classes, each from the text of its first document."""
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                sets = [s.view(np.int64) for s in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(texts)), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    texts = _texts(docs).join(classes.select("id", F.col("first.row_key").alias("row_key")), "row_key").select("id", "text")
    return texts.mapInArrow(full_sets, "id long, shingles array<bigint>").dropDuplicates(["id"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    found = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
    found = found.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return found.filter(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _near(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures allow the similarity."""
    def close(a: pd.Series, m: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(may_be_alike((*unpacked(a), m.to_numpy()), (*unpacked(b), n.to_numpy()), percent))

    side = classes.select("id", "signature", "n_shingles")
    found = pairs.join(side.toDF("a", "_a", "_na"), "a").join(side.toDF("b", "_b", "_nb"), "b")
    return found.filter(F.pandas_udf(close, "boolean")("_a", "_na", "_b", "_nb")).select("a", "b")


def _across(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): near signatures that share a key but no label yet.

    Members of a key are dealt to blocks, and each pair of blocks is one group of bounded size, so
    a key that many documents have is compared by many tasks. Rows of ``members``: key, id,
    label, signature, n_shingles, blocks.
    """
    def compared(ids: np.ndarray, labels: np.ndarray, block: np.ndarray, signs: tuple, within: bool) -> set[tuple[int, int]]:
        found = set()
        # Rows with the most common label need no comparison with each other.
        values, counts = np.unique(labels, return_counts=True)
        for i in np.flatnonzero(labels != values[counts.argmax()]):
            near = np.flatnonzero((labels != labels[i]) & (within | (block != block[i])))
            near = near[may_be_alike(tuple(x[near] for x in signs), tuple(x[i] for x in signs), percent)]
            found.update((min(int(ids[i]), x), max(int(ids[i]), x)) for x in ids[near].tolist())
        return found

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            rows = held if batch is None else pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if rows is None or not len(rows):
                continue
            key, i, j, ids, labels, block = (rows[c].to_numpy() for c in ("key", "i", "j", "id", "label", "block"))
            cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)) + 1
            # The last group may go on in the next batch.
            cuts = [0, *cuts.tolist(), *([len(rows)] if batch is None else [])]
            signs = (*unpacked(rows["signature"].to_pylist()), rows["n_shingles"].to_numpy())
            found = set()
            for x, y in itertools.pairwise(cuts):
                if (labels[x:y] != labels[x]).any():
                    found |= compared(ids[x:y], labels[x:y], block[x:y], tuple(s[x:y] for s in signs), i[x] == j[x])
            held = rows.slice(cuts[-1])
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = members.withColumn("block", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("key", F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"), "id", "label", "signature", "n_shingles", "block")
    dealt = dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from every id of the edges (a, b).

    Alternates two steps until nothing changes: every neighbour above an id is linked to
    the smallest neighbour, then every neighbour below it. Each takes minima per id,
    so the edges of a hub are summed up before they meet.
    """
    edges = saved(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _linked(both, larger=True)
        edges = saved(_linked(edges, larger=False), "edges")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = seen


def _linked(edges: DataFrame, larger: bool) -> DataFrame:
    # As a table of its own it leaves the edges of a hub free to be split over tasks in the join.
    least = saved(edges.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least")), "least")
    joined = edges.join(least, F.col("a") == F.col("_a")).withColumn("_least", F.least("a", "_least"))
    if larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
    others = joined.filter("b != _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return others.union(joined.select("a", F.col("_least").alias("b"))).filter("a > b").distinct()


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``words``-word shingles share at least ``percent`` in
    100 of their union; component_id is the smallest doc_id that links reach, and that document
    is kept. Equal sets are one class from the start. Classes that share a chunk key are first
    compared with three hubs of that key; what this links needs no further comparison, all other
    pairs of a key are compared by signature, and every link is confirmed on the full sets.

    ``docs`` needs doc_id and text. Texts without words, null ones too, link with nothing. Exactly
    one row of each group is kept, also where rows repeat a doc_id, with the same text or another;
    one without a doc_id only stays if the whole group has none. An empty table gives an empty result.
    """
    return _judged(docs, words, percent).drop("row_key")


def _judged(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``near_copies`` with their row_key."""
    signed = saved(signed_documents(docs, words).withColumn("_row", F.monotonically_increasing_id()), "signatures")
    first_row = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "_row"))
    classes = signed.filter("digest is not null").groupBy("digest").agg(
        first_row.alias("first"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    classes = saved(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    keys = _keys(classes)
    least = [(F.min(F.col("id").bitwiseXOR(F.lit(mask)))).bitwiseXOR(F.lit(mask)) for mask in HUB_MASKS]
    hubs = saved(keys.groupBy("key").agg(F.array(*least).alias("hubs"), F.count("*").alias("n")).filter("n > 1"), "hubs")
    shared = saved(keys.join(hubs, "key"), "shared")
    stars = shared.select("id", F.explode("hubs").alias("hub")).filter("id != hub")
    stars = stars.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    sets = saved(_full_sets(docs, classes.join(shared, "id", "left_semi"), words), "sets")
    links = _confirmed(saved(_near(stars, classes, percent), "pairs"), sets, percent)
    first = saved(connected_components(links), "labels")

    labelled = shared.select("key", "id").join(first, "id", "left")
    labelled = saved(labelled.select("key", "id", F.coalesce("component", "id").alias("label")), "labelled")
    mixed = labelled.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("n")).filter("x != y")
    open_keys = saved(mixed.select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")), "open")
    members = labelled.join(open_keys, "key").join(classes.select("id", "signature", "n_shingles"), "id")
    rest = _confirmed(saved(_across(members, percent), "pairs"), sets, percent)
    linked = saved(connected_components(first.select(F.col("id").alias("a"), F.col("component").alias("b")).union(rest)), "components")

    groups = classes.join(linked, "id", "left").select("digest", "first", F.coalesce("component", "id").alias("component"))
    # As a table of its own it leaves a large group free to be split over tasks in the join.
    keepers = saved(groups.groupBy(F.col("component").alias("_component")).agg(F.min("first").alias("_keep")), "keepers")
    groups = groups.join(keepers, F.col("component") == F.col("_component"))
    groups = saved(groups.select(F.col("digest").alias("_digest"), "_keep"), "groups")
    out = signed.join(groups, signed.digest == F.col("_digest"), "left")
    return out.select("doc_id", "row_key", "n_shingles", F.coalesce("_keep.doc_id", "doc_id").alias("component_id"),
                      F.coalesce(F.col("_row") == F.col("_keep._row"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stay, one of each group, with all their columns."""
    return kept_rows(docs, _text_key(), _judged(docs, words, percent))
