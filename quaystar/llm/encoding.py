"""Token ids of many texts at once by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

END_OF_WORD = "</w>"
BATCH_BYTES = 2_000_000


def slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, part) of consecutive parts with about ``limit`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
        # The caller's arrays are gone by now; workers live on, so the pool gives their memory back.
        pa.default_memory_pool().release_unused()


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - ends + lengths, lengths)
    return flat[np.arange(len(shift), dtype=np.int64) + shift]


class TextEncoder:
    """Encodes whole texts exactly as the library does, without added special tokens.

    Only for vocabularies that drop white space, lower-case and mark word ends: there a text's ids
    are those of its white-space-separated pieces, so each different piece is encoded once and
    its ids are kept. At ``capacity`` pieces the store starts anew from those in use, which bounds its memory.
    """

    def __init__(self, path: str, capacity: int = 500_000) -> None:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        if vocabulary["model"].get("end_of_word_suffix") != END_OF_WORD:
            raise ValueError(f"{path} has no {END_OF_WORD} marks")
        self.tokenizer = Tokenizer.from_file(path)
        # Words of a to z are one run in lower case already, so they skip the rules for that.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer, self.plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        self.specials = [t["content"].lower() for t in vocabulary["added_tokens"]]
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for token, i in vocabulary["model"]["vocab"].items() if token.endswith(END_OF_WORD)]] = True
        self.capacity = capacity
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.flat, self.starts, self.lengths = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)
        self.used = 0

    def _forget_others(self, pieces: list[str]) -> None:
        """Starts the store anew with the ids it has of ``pieces``."""
        kept = [p for p in pieces if p in self.slots]
        slots = np.fromiter(map(self.slots.__getitem__, kept), np.int64, len(kept))
        lengths = self.lengths[slots]
        ids = gather(self.flat, self.starts[slots], lengths)
        self._clear()
        self.slots.update(zip(kept, range(len(kept))))
        self._store(ids, lengths, 0)

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _store(self, ids: np.ndarray, lengths: np.ndarray, first: int) -> None:
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while first + len(lengths) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.flat[self.used:self.used + len(ids)] = ids
        self.starts[first:first + len(lengths)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first:first + len(lengths)] = lengths
        self.used += len(ids)

    def _learn(self, pieces: list[str]) -> None:
        """Stores the ids of new pieces. Runs of letters are encoded together and told apart by the word ends."""
        plain, letters, others = [], [], []
        for p in pieces:
            (others if not p.isalpha() else plain if p.isascii() else letters).append(p)
        groups = [(coder, words[k:k + 1000]) for coder, words in ((self.plain, plain), (self.tokenizer, letters)) for k in range(0, len(words), 1000)]
        for coder, group in groups:
            ids = np.array(coder.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.is_end[ids]) + 1
            if len(ends) != len(group):
                others += group
                continue
            first = len(self.slots)
            self.slots.update(zip(group, range(first, first + len(group))))
            self._store(ids, np.diff(ends, prepend=0), first)
        for k in range(0, len(others), 1000):
            group = others[k:k + 1000]
            ids = self._library(group)
            first = len(self.slots)
            self.slots.update(zip(group, range(first, first + len(group))))
            flat = np.fromiter((i for x in ids for i in x), np.uint32)
            self._store(flat, np.array([len(x) for x in ids], np.int64), first)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids per text); null is the empty text."""
        # Some string functions misread an array that starts inside its buffers, so it is copied out.
        texts = (texts.take(pa.array(np.arange(len(texts)))) if texts.offset else texts).cast(pa.large_string())
        lowered = pc.ascii_lower(pc.fill_null(texts, ""))
        special = np.zeros(len(texts), bool)
        for token in self.specials:
            special |= pc.match_substring(lowered, token).to_numpy(zero_copy_only=False)
        if special.any():
            lowered = pc.if_else(pa.array(special), pa.scalar("", pa.large_string()), lowered)
        # Signs between a word and the next white space are a run of their own in any case.
        apart = pc.replace_substring_regex(lowered, r"([a-z0-9à-öø-ÿ])([.,;:!?*#$%&]+)(\s|$)", r"\1 \2\3")
        pieces = pc.ascii_split_whitespace(apart)
        coded = pieces.flatten().dictionary_encode()
        known = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.slots) + len(known) > self.capacity:
            self._forget_others(known)
        self._learn([p for p in known if p not in self.slots])
        slots = np.fromiter(map(self.slots.__getitem__, known), np.int64, len(known))[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[slots]
        ids = gather(self.flat, self.starts[slots], lengths)
        offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        counts = np.diff(np.concatenate([[0], np.cumsum(lengths)])[offsets])
        if special.any():
            # Their own strings for special tokens are whole ids, which only the library finds.
            parts = np.split(ids, np.cumsum(counts)[:-1])
            rows = np.flatnonzero(special)
            for row, found in zip(rows, self._library([texts[int(r)].as_py() for r in rows])):
                parts[row] = np.array(found, np.uint32)
                counts[row] = len(found)
            ids = np.concatenate(parts).astype(np.uint32)
        return ids, counts


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder for a vocabulary file, one per Python worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
