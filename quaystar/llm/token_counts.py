"""Token counts by byte-pair merging, without making any ids."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quaystar.llm.encoding import slices


class MergeCounter:
    """Counts the tokens of texts for a byte-level BPE vocabulary that drops white space and marks word ends.

    The vocabulary file's own rules normalise a text and split it into pieces; only the merging is done here.
    """

    def __init__(self, path: str, capacity: int = 1_000_000) -> None:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        model = vocabulary["model"]
        end, ids = model["end_of_word_suffix"], model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.inner = {c: i for c, i in ids.items() if len(c) == 1}
        self.final = {c: ids[c + end] for c in self.inner}
        library = Tokenizer.from_file(path)
        self.normalized, self.pieces = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.specials = regex.compile("|".join(regex.escape(t["content"]) for t in vocabulary["added_tokens"]))
        self.capacity = capacity
        self.known: dict[str, int] = {}

    def merged(self, piece: str) -> int:
        """Symbols left of one piece, which has a character for each byte: its bytes minus the merges.

        The symbols are a linked list; a heap gives the adjacent pair of the lowest rank, the
        leftmost of equals. An entry is stale if its pair no longer stands at its place.
        """
        n = len(piece)
        symbols = [self.inner[c] for c in piece]
        symbols[-1] = self.final[piece[-1]]
        if n == 1:
            return 1
        ranks, after, before = self.ranks, [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(found[0], i, found[1]) for i in range(n - 1) if (found := ranks.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i, new = heapq.heappop(heap)
            j = after[i]
            if j < 0 or symbols[i] < 0 or (found := ranks.get((symbols[i], symbols[j]))) is None or found[0] != rank:
                continue
            merges += 1
            symbols[i], symbols[j] = new, -1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if found := ranks.get((new, symbols[k])):
                    heapq.heappush(heap, (found[0], i, found[1]))
            h = before[i]
            if h >= 0 and (found := ranks.get((symbols[h], new))):
                heapq.heappush(heap, (found[0], h, found[1]))
        return n - merges

    def count(self, text: str) -> int:
        """Tokens of a text. A special token's own string inside it counts as one."""
        total = 0
        for i, part in enumerate(self.specials.split(text)):
            total += i > 0
            total += sum(self.merged(piece) for piece, _ in self.pieces(self.normalized(part)))
        return total

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text. No token holds white space, so each different word is counted once."""
        texts = pa.array(texts.to_pylist(), pa.large_string()) if texts.offset else texts.cast(pa.large_string())
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        if len(self.known) + len(coded.dictionary) > self.capacity:
            self.known.clear()
        found = []
        for word in coded.dictionary.to_pylist():
            n = self.known.get(word)
            if n is None:
                n = self.known[word] = self.count(word)
            found.append(n)
        each = np.array(found, np.int64)[coded.indices.to_numpy(zero_copy_only=False)]
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        return np.diff(np.concatenate([[0], np.cumsum(each)])[offsets])


_counters: dict[str, MergeCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text.

    ``docs`` needs doc_id and text; a null text is empty and has no tokens, repeated rows get one
    result each, and an empty table gives an empty result. ``vocabulary`` is the path of a
    tokenizers file on every machine.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _counters:
            _counters[vocabulary] = MergeCounter(vocabulary)
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), sizes, pa.array(_counters[vocabulary].counts(texts))],
                    names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
