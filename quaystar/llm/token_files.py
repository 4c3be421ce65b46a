"""Token-id files compressed by pair grammars (Re-Pair), with decoding of single documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.llm.common import text_of
from quaystar.llm.encoding import encoder, gather, slices

SHARD_BYTES = 4_000_000
TABLE_BITS = 19
BLOBS = ("n_tokens", "rules", "rule_lengths", "symbols", "symbol_ends")
SHARD_SCHEMA = ("file int, start long, ids long, base int, doc_ids array<bigint>, "
                + ", ".join(f"{name} binary" for name in BLOBS))


def _widths(symbols: np.ndarray, base: int, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    known = np.concatenate([[1], lengths]).astype(np.int64)
    return known[np.where(symbols < base, 0, symbols - np.uint32(base) + np.uint32(1))]


def compress(ids: np.ndarray, ends: np.ndarray, base: int, least: int = 8,
             min_gain: float = 0.05) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(rules, rule lengths, symbols, symbol ends) of documents whose ids end at ``ends``.

    Each round replaces pairs that occur at least ``least`` times by new symbols from ``base``
    on, of two overlapping pairs the more frequent one, until a round would shorten the
    documents by less than ``min_gain``. Pairs never cross from one document to the next. Pairs are counted in a
    table with one pair a place; a pair whose place is taken gets another place next round.
    """
    symbols, last = ids.astype(np.uint32), np.zeros(len(ids), bool)
    last[ends[ends > 0] - 1] = True
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    for turn in range(64):
        if len(symbols) < 2:
            break
        left, right = symbols[:-1], symbols[1:]
        place = ((left * np.uint32(0x9E3779B1 + 2 * turn) + right * np.uint32(0x85EBCA6B)) >> np.uint32(32 - TABLE_BITS)).astype(np.intp)
        pair = (left.astype(np.uint64) << np.uint64(32)) | right
        pair[last[:-1]] = 0
        table = np.zeros(1 << TABLE_BITS, np.uint64)
        table[place] = pair
        own = np.flatnonzero((table.take(place) == pair) & (pair > 0))
        place = place.take(own)
        count = np.bincount(place, minlength=1 << TABLE_BITS).take(place)
        often = count >= least
        own, place, count = own[often], place[often], count[often]
        beside = np.diff(own) == 1
        chosen = np.ones(len(own), bool)
        chosen[1:] &= ~beside | (count[1:] > count[:-1])
        chosen[:-1] &= ~beside | (count[:-1] >= count[1:])
        at, place = own[chosen], place[chosen]
        often = np.bincount(place, minlength=1 << TABLE_BITS).take(place) >= least
        at, place = at[often], place[often]
        if len(at) < min_gain * len(symbols):
            break
        used = np.flatnonzero(np.bincount(place))
        names = np.zeros(1 << TABLE_BITS, np.uint32)
        names[used] = base + len(rules) + np.arange(len(used))
        new = np.stack([table[used] >> np.uint64(32), table[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        lengths = np.concatenate([lengths, _widths(new, base, lengths).sum(axis=1)])
        rules = np.concatenate([rules, new])
        symbols[at], last[at] = names.take(place), last[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, last = symbols[stays], last[stays]
    symbol_ends = np.searchsorted(np.cumsum(_widths(symbols, base, lengths)), ends) + 1
    return rules, lengths, symbols, symbol_ends


def expand(symbols: np.ndarray, base: int, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of any run of symbols, such as one document's. Rules refer to earlier rules only."""
    starts = np.cumsum(lengths) - lengths
    table = np.zeros(int(lengths.sum()), np.uint32)
    for (left, right), start, length in zip(rules.tolist(), starts.tolist(), lengths.tolist()):
        for side in (left, right):
            if side < base:
                table[start] = side
                start += 1
            else:
                size, source = int(lengths[side - base]), int(starts[side - base])
                table[start:start + size] = table[source:source + size]
                start += size
    is_rule = symbols >= base
    rule = np.where(is_rule, symbols - np.uint32(base), 0).astype(np.int64)
    plain = len(table) + np.arange(len(symbols))
    return gather(np.concatenate([table, symbols]), np.where(is_rule, np.append(starts, 0)[rule], plain) if len(starts) else plain,
                  _widths(symbols, base, lengths))


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` behind each document, and where each document ends."""
    ends = np.cumsum(counts + 1)
    inside = np.ones(int(ends[-1]) if len(ends) else 0, bool)
    inside[ends - 1] = False
    out = np.full(len(inside), end_id, np.uint32)
    out[inside] = ids
    return out, ends


def write_token_files(docs: DataFrame, location: str, vocabulary: str, end_id: int = 1,
                      shard_bytes: int = SHARD_BYTES) -> None:
    """Writes the ids of every whole text, ``end_id`` behind each, in ascending doc_id order.

    The files are Parquet. A row is a shard of about ``shard_bytes`` of text: its pair rules, the
    length each rule expands to, the symbols of its documents and where each document's symbols
    end, so one document is decoded without the others. ``file`` and ``start`` (ids before it in
    its file) give a shard's place. ``docs`` needs doc_id and text; a null text has only its end
    id, rows without a doc_id come first, rows that share one are all written, an empty table
    gives no shards. ``vocabulary`` is the path of a tokenizers file on every machine.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, start = encoder(vocabulary), 0
        base = coder.tokenizer.get_vocab_size()
        for batch in batches:
            for first, texts in slices(batch.column("text"), shard_bytes):
                ids, ends = with_end(*coder.encode(texts), end_id)
                rules, lengths, symbols, symbol_ends = compress(ids, ends, base)
                arrays = (np.diff(ends, prepend=0), rules, lengths, symbols, symbol_ends)
                yield pa.RecordBatch.from_arrays([
                    batch.column("file").slice(first, 1), pa.array([start]), pa.array([len(ids)]), pa.array([base], pa.int32()),
                    pa.array([batch.column("doc_id").slice(first, len(texts)).to_pylist()], pa.list_(pa.int64())),
                    *[pa.array([x.astype("<u4").tobytes()], pa.binary()) for x in arrays],
                ], names=["file", "start", "ids", "base", "doc_ids", *BLOBS])
                start += len(ids)

    # The text's hash spreads rows that share a doc_id and gives them a fixed order.
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("file", F.spark_partition_id())
    rows.mapInArrow(shards, SHARD_SCHEMA).write.parquet(location)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                counts, rules, lengths, symbols = (np.frombuffer(shard[name], "<u4") for name in BLOBS[:4])
                ids = memoryview(expand(symbols, shard["base"], rules.reshape(-1, 2), lengths.astype(np.int64)).astype("<u4").tobytes())
                stops = np.cumsum(counts, dtype=np.int64)
                crcs = [zlib.crc32(ids[4 * (stop - n):4 * stop]) for stop, n in zip(stops.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard["file"]] * len(counts), pa.int32()), pa.array(shard["doc_ids"], pa.int64()),
                    pa.array(shard["start"] + stops - counts), pa.array(counts.astype(np.int64)), pa.array(crcs, pa.int64()),
                ], names=["file", "doc_id", "place", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(location)
    # One row per file, so a task can add them up in order.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = shards.groupBy(F.col("file").alias("_file")).agg(F.sum("ids").alias("_ids"))
    files = files.select("_file", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_before"))
    found = shards.drop("ids").mapInArrow(documents, "file int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(files, found.file == F.col("_file")).select(
        "doc_id", (F.col("place") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")
