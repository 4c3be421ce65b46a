"""Packing documents into few fixed-length training sequences."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.llm.common import saved, text_of
from quaystar.llm.encoding import encoder, slices
from quaystar.llm.token_files import with_end

PLAN_SCHEMA = "length int, first long, last long, copies int, sequence_id long, offset int"


def document_pieces(docs: DataFrame, vocabulary: str, limit: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, rank): every document's ids, cut only where over ``limit``; with the ids themselves on request.

    ``rank`` counts the pieces of equal length before it in its partition. The ids come as their ``low`` and ``high``
    16 bits, for ``whole_ids``; most vocabularies need no high ones, which are null then, so the ids take half the room.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, rank long" + ", low array<smallint>, high array<smallint>" * with_ids
    names = [column.split(" ")[0] for column in schema.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, seen = encoder(vocabulary), np.zeros(limit + 1, np.int64)
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                ids, ends = with_end(*coder.encode(texts), end_id)
                counts = np.diff(ends, prepend=0)
                parts = -(-counts // limit)
                row = np.repeat(np.arange(len(counts)), parts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = piece * limit
                length = np.minimum(limit, counts[row] - start)
                at = ((ends - counts)[row] + start) * 4
                data = memoryview(ids.astype("<u4").tobytes())
                crcs = [zlib.crc32(data[a:a + n]) for a, n in zip(at.tolist(), (4 * length).tolist())]
                by_length = np.argsort(length, kind="stable")
                rank = np.empty(len(length), np.int64)
                rank[by_length] = np.arange(len(length)) - np.searchsorted(length[by_length], length[by_length])
                rank += seen[length]
                seen += np.bincount(length, minlength=limit + 1)
                columns = [batch.column("doc_id").slice(first, len(texts)).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                           pa.array(start), pa.array(length), pa.array(crcs, pa.int64()), pa.array(rank)]
                if with_ids:
                    # The pieces of a document and the documents follow each other without gaps.
                    bounds = pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32))
                    low, high = [pa.ListArray.from_arrays(bounds, half.astype(np.uint16).view(np.int16)) for half in (ids & 0xFFFF, ids >> 16)]
                    columns += [low, high if ids.max(initial=0) > 0xFFFF else pa.nulls(len(high), high.type)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
    return rows.mapInArrow(pieces, schema)


def whole_ids() -> Column:
    """The ids of a piece from their halves."""
    low = F.transform("low", lambda x: x.cast("int").bitwiseAND(F.lit(0xFFFF)))
    both = F.zip_with(low, "high", lambda x, y: x.bitwiseOR(F.shiftleft(y.cast("int"), 16)))
    return F.when(F.col("high").isNull(), low).otherwise(both)


def packing_plan(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces share a sequence, from the number of pieces of each length.

    Lengths are taken from the longest down. First the dominance rule: a piece and one other that
    fill a sequence exactly are as good as any set with the first piece, so those pairs are
    fixed for good, as is a piece that nothing fits beside, or beside which only one piece fits
    (then the longest such). What is left goes best-fit: into the fullest started sequences with
    room. Pieces of one length are placed together, so the work and the plan depend on
    the number of different lengths, at most ``limit``, and not on the number of documents.

    Rows are (length, first, last, copies, sequence_id, offset): the pieces of a length with rank
    first..last-1 fill consecutive sequences from ``sequence_id`` on at ``offset``, ``copies`` to each.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    ranks = dict.fromkeys(left, 0)
    lengths = sorted(left)
    plan: list[tuple[int, int, int, int, int, int]] = []
    sequences = 0
    open_groups: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def place(length: int, n: int, copies: int, sequence: int, offset: int) -> None:
        first = ranks[length]
        ranks[length] = first + n * copies
        plan.append((length, first, first + n * copies, copies, sequence, offset))
        left[length] -= n * copies
        if not left[length]:
            del lengths[bisect_left(lengths, length)]

    def start(n: int, used: int, sequence: int) -> None:
        room = limit - used
        if room and lengths and lengths[0] <= room:
            if not open_groups.get(room):
                insort(rooms, room)
            open_groups.setdefault(room, []).append((sequence, n))

    # Dominance: fix what no other choice can beat.
    for length in sorted(left, reverse=True):
        n = left[length]
        if not n or not lengths:
            continue
        room = limit - length
        if room == length:
            pairs = n // 2
            if pairs:
                place(length, pairs, 2, sequences, 0)
                sequences += pairs
            continue
        if left.get(room) and room < length:
            pairs = min(n, left[room])
        elif lengths[0] > room:
            place(length, n, 1, sequences, 0)
            sequences += n
            continue
        else:
            # Only one more piece fits if the two shortest together are too long.
            second = lengths[0] if left[lengths[0]] > 1 else lengths[1] if len(lengths) > 1 else limit
            at = bisect_left(lengths, room + 1) - 1
            if lengths[0] + second <= room or lengths[at] >= length:
                continue
            room = lengths[at]
            pairs = min(n, left[room])
        place(length, pairs, 1, sequences, 0)
        place(room, pairs, 1, sequences, length)
        sequences += pairs

    # Best fit for the rest, longest first.
    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                copies = min(limit // length, left[length])
                n = left[length] // copies
                place(length, n, copies, sequences, 0)
                start(n, length * copies, sequences)
                sequences += n
                continue
            room = rooms[at]
            sequence, size = open_groups[room].pop()
            if not open_groups[room]:
                del rooms[at]
            copies = min(room // length, left[length])
            n = min(size, left[length] // copies)
            if n < size:
                if not open_groups[room]:
                    insort(rooms, room)
                open_groups[room].append((sequence + n, size - n))
            place(length, n, copies, sequence, limit - room)
            start(n, limit - room + length * copies, sequence)
    return plan


def pack_documents(docs: DataFrame, vocabulary: str, limit: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with the sequence and the offset in it where each one stands.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and with ``with_ids`` the piece's token ids,
    so that the pieces of a sequence in order of offset are what a model is trained on. The driver sees only the
    number of pieces of each length, at most ``limit`` rows at any size of the corpus. Pieces then
    find their place by their rank among the pieces of their length: ranks are counted within
    each stored part as it is encoded, so a length that most pieces have is no single task's work.

    ``docs`` needs doc_id and text; a null text has only its end id, rows that share a doc_id are all
    packed, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = saved(document_pieces(docs, vocabulary, limit, end_id, with_ids).withColumn("part", F.spark_partition_id()), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {row.length: row.n for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(packing_plan(counts, limit), PLAN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select(F.col("length").alias("_length"), F.col("part").alias("_part"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    placed = pieces.withColumnRenamed("rank", "_rank").join(bases, (F.col("length") == F.col("_length")) & (F.col("part") == F.col("_part")))
    placed = placed.withColumn("_rank", F.col("_rank") + F.col("_base")).drop("_length", "_part", "_base", "part")
    slots = plan.groupBy(F.col("length").alias("_length")).agg(F.sort_array(F.collect_list(
        F.struct("first", "last", "copies", "sequence_id", "offset"))).alias("_slots"))
    placed = placed.join(F.broadcast(slots), F.col("length") == F.col("_length"))
    slot = F.element_at(F.filter("_slots", lambda s: F.col("_rank") < s["last"]), 1)
    placed = placed.withColumn("_slot", slot).withColumn("_rank", F.col("_rank") - F.col("_slot.first"))
    copies = F.col("_slot.copies")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("_slot.sequence_id") + F.floor(F.col("_rank") / copies)).cast("long").alias("sequence_id"),
        (F.col("_slot.offset") + F.pmod("_rank", copies) * F.col("length")).cast("long").alias("offset"),
        *[whole_ids().alias("ids")] * with_ids,
    )
