"""Removing passages that came before, by sorting suffixes only as deep as the threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.llm.common import saved, text_of
from quaystar.llm.encoding import slices

# Suffixes are hashed for so many places at once, which bounds the memory for long texts.
BLOCK = 1 << 18
# Positions in a block, in the lower bits of packed hashes.
POSITION_BITS = 19
# A place is a start in its text (31 bits), a short checksum of the text (26) and the number of suffixes (6).
CHECK_BITS, COUNT_BITS = 26, 6
COUNT_MASK = (1 << COUNT_BITS) - 1
RUN_SCHEMA = "digit long, context long, id long, place long"
NO_ID = (1 << 63) - 1


class SuffixHasher:
    """Hashes of all substrings of one length in a block of bytes, from one running sum over the block."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, room: int) -> None:
        odd = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64)
        self.values = odd * np.uint64(2) + np.uint64(1)
        self.powers, self.inverses = (self._powers(base, room) for base in (self.BASE, pow(self.BASE, -1, 1 << 64)))

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=out[1:])
        return out

    def hashes(self, sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        found = (sums[ends] - sums[starts]) * self.inverses[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(29))


_hashers: dict[int, SuffixHasher] = {}


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, where each text ends in them)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets[1:] - offsets[0]


def suffix_runs(data: np.ndarray, ends: np.ndarray, depth: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(start, number, digit, context) of runs of neighbouring suffixes with at least ``depth`` bytes of their text left.

    A suffix's first digit is the string of ``anchor`` bytes with the least hash among its first ``depth`` bytes, the
    leftmost of equals. Neighbours mostly share it, so a run of them is one row. ``context`` covers the first
    ``depth`` bytes of all suffixes of the run.
    """
    if depth not in _hashers:
        _hashers[depth] = SuffixHasher(BLOCK + depth + 1)
    hasher = _hashers[depth]
    width, found = depth - anchor + 1, []
    starts_of = np.concatenate([[0], ends[:-1]])
    for begin in range(0, max(0, len(data) - depth + 1), BLOCK):
        block = data[begin:begin + BLOCK + depth - 1]
        sums = hasher.sums(block)
        n = len(block) - anchor + 1
        anchors = hasher.hashes(sums, slice(0, n), slice(anchor, anchor + n))
        least = (anchors & ~np.uint64((1 << POSITION_BITS) - 1)) | np.arange(n, dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = width - span
        least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
        at = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        # Suffixes that are long enough, text by text.
        text = np.arange(np.searchsorted(ends, begin, "right"), np.searchsorted(starts_of, begin + len(at), "left"))
        low, high = np.maximum(starts_of[text] - begin, 0), np.minimum(ends[text] - depth + 1 - begin, len(at))
        whole = np.zeros(len(at) + 1, np.int8)
        np.add.at(whole, low[high > low], 1)
        np.add.at(whole, high[high > low], -1)
        places = np.flatnonzero(np.cumsum(whole[:-1], dtype=np.int8))
        if not len(places):
            continue
        first = np.ones(len(places), bool)
        first[1:] = at[places][1:] != at[places][:-1]
        # Where one text ends and the next begins at once, a new run begins too.
        first[np.isin(places, low)] = True
        index = np.flatnonzero(first)
        start, number = places[index], np.diff(index, append=len(places))
        found.append((start + begin, number, anchors[at[start]].view(np.int64),
                      hasher.hashes(sums, start, start + number + depth - 1).view(np.int64)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(column) for column in zip(*found))


def run_rows(ids: np.ndarray, checks: np.ndarray, data: np.ndarray, ends: np.ndarray, depth: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Columns of RUN_SCHEMA for some texts.

    Runs that repeat an earlier one of the same texts are known to go, so they only leave joined spans: rows
    with 0 suffixes, the span's length as context, and a digit of their own.
    """
    start, number, digit, context = suffix_runs(data, ends, depth, anchor)
    text = np.searchsorted(ends, start, "right")
    start = start - np.concatenate([[0], ends[:-1]])[text]
    owner, check = ids[text], checks[text]
    place = (start << CHECK_BITS + COUNT_BITS) | (check << COUNT_BITS) | number
    order = np.lexsort((place, owner, context, digit))
    same = (digit[order][1:] == digit[order][:-1]) & (context[order][1:] == context[order][:-1])
    # The first of equal runs, for each; rows that are repeated whole stand at the same place and are no repetition.
    group = np.concatenate([[0], np.flatnonzero(~same) + 1]) if len(order) else np.zeros(0, np.int64)
    first = np.repeat(order[group], np.diff(group, append=len(order)))
    known = np.zeros(len(order), bool)
    known[order] = (owner[first] != owner[order]) | (place[first] != place[order])
    left = ~known
    gone = np.flatnonzero(known)
    opens = np.ones(len(gone), bool)
    opens[1:] = (gone[1:] != gone[:-1] + 1) | (text[gone[1:]] != text[gone[:-1]])
    head = gone[opens]
    tail = gone[np.append(np.flatnonzero(opens)[1:] - 1, len(gone) - 1)] if len(gone) else head
    length = start[tail] + number[tail] + depth - 1 - start[head]
    spans = (start[head] << CHECK_BITS + COUNT_BITS) | (check[head] << COUNT_BITS)
    own_digit = (context[head].view(np.uint64) ^ (owner[head].view(np.uint64) * np.uint64(SuffixHasher.BASE)) ^ spans.view(np.uint64)).view(np.int64)
    return tuple(np.concatenate(pair) for pair in (
        (digit[left], own_digit), (context[left], length), (owner[left], owner[head]), (place[left], spans)))


def _start_of(place: str) -> Column:
    return F.shiftright(place, CHECK_BITS + COUNT_BITS)


def _check_of(place: str) -> Column:
    return F.shiftright(place, COUNT_BITS).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def drop_repeated_passages(docs: DataFrame, depth: int = 100, anchor: int = 40) -> DataFrame:
    """Every text without the bytes of strings of ``depth`` bytes that also start earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same one. Overlaps count, strings don't
    cross documents, and they are judged on the texts as given. Columns: doc_id, n_bytes, spans (start and length of every
    removed stretch) and kept (the other bytes, as binary: a stretch may begin or end inside a character).

    The suffixes of all texts are sorted by their first ``depth`` bytes, from the most significant digit on. Runs of
    neighbouring suffixes travel as one row as long as they agree. The first pass sorts runs by their first digit, a
    string of ``anchor`` bytes; those alone with it are unique and leave. Of runs that agree in all their bytes, all but
    the first are repeated. Only where runs agree in part, the last pass sorts their single suffixes. Repeated runs within
    a slice of text are joined before anything is shuffled.

    ``docs`` needs doc_id and text; others are ignored. A null text is empty. Documents without a doc_id come last. Rows
    that repeat a doc_id and its text are one document and get the same result; different texts with one doc_id
    stand in the order of where the string starts. An empty table gives an empty result. At most 63 suffixes can share a
    digit, so ``depth`` - ``anchor`` must be under 63.
    """
    if not 0 <= depth - anchor < COUNT_MASK:
        raise ValueError("depth must exceed anchor by 0 to 62 bytes")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
    texts = texts.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                         F.crc32("text").bitwiseAND(F.lit((1 << CHECK_BITS) - 1)).alias("check"), "text")

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, checks = (batch.column(c).to_numpy() for c in ("id", "check"))
            for first, part in slices(batch.column("text")):
                columns = run_rows(ids[first:first + len(part)], checks[first:first + len(part)], *bytes_of(part), depth, anchor)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["digit", "context", "id", "place"])

    runs = texts.select("id", "check", "text").mapInArrow(runs_of, RUN_SCHEMA).repartition("digit")
    number = F.col("place").bitwiseAND(F.lit(COUNT_MASK))
    here = F.struct("id", "place")
    same_digit = Window.partitionBy("digit")
    runs = runs.select("*", number.alias("n"), F.first(here).over(Window.partitionBy("digit", "context").orderBy("id", "place")).alias("first"),
                       (F.min("context").over(same_digit) != F.max("context").over(same_digit)).alias("mixed"))
    gone = (F.col("n") == 0) | (F.col("first") != here)
    found = runs.filter(gone | F.col("mixed")).select(
        "id", _check_of("place").alias("check"), _start_of("place").cast("int").alias("start"), "n", "digit", gone.alias("gone"),
        F.when(F.col("n") == 0, F.col("context")).otherwise(F.col("n") + depth - 1).alias("length"))
    found = saved(found, "repeated-runs")

    def contexts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                rows = batch.slice(first, len(part))
                data, ends = bytes_of(part)
                partial = rows.column("partial")
                fields = {name: partial.flatten().field(name).to_numpy() for name in ("start", "n", "digit")}
                counts = np.diff(partial.offsets.to_numpy())
                begin = fields["start"] + np.repeat(np.concatenate([[0], ends[:-1]]), counts)
                contexts = [data[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + fields["n"] + depth - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fields["digit"]), *(pa.array(np.repeat(rows.column(c).to_numpy(), counts)) for c in ("id", "check")),
                     pa.array(fields["start"]), pa.array(contexts, pa.binary())], names=["digit", "id", "check", "start", "context"])

    partial = found.filter("not gone").groupBy("id", "check").agg(F.collect_list(F.struct("start", "n", "digit")).alias("partial"))
    contexts = texts.select("id", "check", "text").join(partial, ["id", "check"]).mapInArrow(
        contexts_of, "digit long, id long, check long, start int, context binary").repartition("digit")
    suffixes = F.transform(F.sequence(F.lit(1), F.octet_length("context") - depth + 1), lambda i: F.xxhash64(F.substring("context", i, F.lit(depth))))
    windows = contexts.select("digit", "id", "check", "start", F.posexplode(suffixes).alias("i", "suffix"))
    at = F.struct("id", (F.col("start") + F.col("i")).alias("start"), "check")
    windows = windows.select("digit", "suffix", at.alias("at"), F.col("i"))
    earliest = F.first("at").over(Window.partitionBy("digit", "suffix").orderBy("at"))
    windows = windows.withColumn("earliest", earliest).filter("at != earliest")
    # Neighbours go on as one bit each of the run they come from.
    bits = windows.groupBy("at.id", "at.check", (F.col("at.start") - F.col("i")).alias("start")).agg(
        F.bit_or(F.expr("shiftleft(1L, i)")).alias("bits"))
    spans = found.filter("gone").select("id", "check", "start", "length", F.lit(0).cast("long").alias("bits")).union(
        bits.select("id", "check", "start", F.lit(0).cast("long"), "bits"))
    spans = spans.groupBy("id", "check").agg(F.collect_list(F.struct("start", "length", "bits")).alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                rows = []
                for text, removed in zip(part, batch.column("removed").slice(first, len(part)).to_pylist()):
                    rows.append(without(text.as_buffer(), removed or [], depth))
                spans, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(part)), pa.array([len(t.as_buffer()) for t in part], pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"])

    return texts.select("doc_id", "id", "check", "text").join(spans, ["id", "check"], "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary")


def without(text: pa.Buffer, removed: list[dict[str, int]], depth: int) -> tuple[list[dict[str, int]], bytes]:
    """(joined spans, other bytes) of a text, from spans and from the bits of runs whose strings go."""
    parts = []
    for span in removed:
        if span["length"]:
            parts.append((span["start"], span["start"] + span["length"]))
        bits, at = span["bits"], span["start"]
        while bits:
            # The lowest unbroken group of ones.
            skip = (bits & -bits).bit_length() - 1
            bits >>= skip
            ones = (~bits & (bits + 1)).bit_length() - 1
            parts.append((at + skip, at + skip + ones - 1 + depth))
            bits, at = bits >> ones, at + skip + ones
    joined: list[list[int]] = []
    for start, end in sorted(parts):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    data, at, kept = memoryview(text), 0, []
    for start, end in joined:
        kept.append(data[at:start])
        at = end
    kept.append(data[at:])
    return [{"start": a, "length": b - a} for a, b in joined], b"".join(kept)


def passage_report(cut: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of texts after ``drop_repeated_passages``."""
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
