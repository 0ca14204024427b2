"""Byte-pair encoding and decoding with forced boundaries.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can
never be merged over, so the text is certainly cut there.  Texts are cut at
such pairs where white space begins, so that no pre-token spans a cut either.
Fragments are encoded each on its own, repeated ones once, and the ids joined.

The ids equal those of the tokenizers library for the same byte-level file,
special tokens standing in the text included.  Every slice of texts is decoded
again; should the fragment table ever give back other bytes, the slice is encoded
without it.

Defined results: a null text counts as empty and has no ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from tarmac.llm.wordhash import SPACES, ByteHasher, gather, giving_back, mix, text_slices

#: The pattern by which byte-level tokenizers cut a text into pre-tokens.
_PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class FragmentCoder:
    """Encodes and decodes with the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, definition: str, most_fragments: int = 1_000_000) -> None:
        parts = json.loads(definition)
        letters = _byte_letters()
        spelled = lambda token: bytes(letters[c] for c in token)
        vocabulary = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        written = {i: spelled(t) for t, i in vocabulary.items() if t not in self.special}
        pairs = {p for b in written.values() for p in zip(b, b[1:])}
        self.forced = np.ones((256, 256), dtype=bool)
        self.forced[tuple(np.array(sorted(pairs)).T)] = False
        merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        in_order = [*letters, *dict.fromkeys("".join(m) for m in merges)]
        self.ids_by_rank = np.array([vocabulary[t] for t in in_order], dtype=np.uint32)
        self.merger = tiktoken.Encoding(
            "fragments", pat_str=_PRE_TOKENS, special_tokens={},
            mergeable_ranks={spelled(t): rank for rank, t in enumerate(in_order)})
        written |= {i: t.encode() for t, i in self.special.items()}
        self.token_length = np.zeros(max(written) + 1, dtype=np.int64)
        for i, b in written.items():
            self.token_length[i] = len(b)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_data = np.frombuffer(b"".join(written[i] for i in sorted(written)), dtype=np.uint8)
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.hasher, self.most_fragments = ByteHasher(), most_fragments
        self.forget()

    def forget(self) -> None:
        """Drop the fragment table."""
        none = np.zeros(0, dtype=np.int64)
        self.known, self.known_at, self.table = none.astype(np.uint64), none, (none.astype(np.uint32), none, none)

    def encode_text(self, text: str) -> np.ndarray:
        """Ids of one text, without the fragment table; special tokens in it keep their own ids."""
        parts = self.cut_special.split(text) if self.cut_special else [text]
        return np.concatenate([
            np.array([self.special[p]], dtype=np.uint32) if i % 2
            else self.ids_by_rank[np.array(self.merger.encode_ordinary(p), dtype=np.int64)] for i, p in enumerate(parts)])

    def _fragment_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data), dtype=bool)
        space = SPACES[data]
        starts[1:] = self.forced[data[:-1], data[1:]] & space[1:] & ~space[:-1]
        starts[bounds[:-1][bounds[:-1] < len(data)]] = True
        return np.flatnonzero(starts)

    def encode_slice(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and where each text's ids begin and end."""
        start = self._fragment_starts(data, bounds)
        end = np.append(start[1:], len(data))
        codes = mix(self.hasher.ranges(self.hasher.prefix(data), start, end))
        distinct, example, which = np.unique(codes, return_index=True, return_inverse=True)
        fresh = np.ones(len(distinct), dtype=bool)
        if len(self.known):
            fresh = self.known[np.searchsorted(self.known, distinct).clip(max=len(self.known) - 1)] != distinct
        raw, encode = data.tobytes(), self.merger.encode_ordinary
        new = [encode(raw[start[i]:end[i]].decode()) for i in example[fresh]]
        if len(self.known) + len(new) > self.most_fragments and fresh.sum() < len(fresh):
            self.forget()
            return self.encode_slice(data, bounds)
        self._remember(distinct[fresh], new)
        at = self.known_at[np.searchsorted(self.known, distinct)]
        flat, lengths, starts = self.table
        ids = gather(flat, starts[at][which], lengths[at][which])
        ends = np.append(0, np.cumsum(lengths[at][which]))
        return ids, ends[np.searchsorted(start, bounds)]

    def _remember(self, codes: np.ndarray, ranks: list[list[int]]) -> None:
        flat, lengths, starts = self.table
        more = np.fromiter(map(len, ranks), np.int64, len(ranks))
        joined = np.fromiter((r for x in ranks for r in x), np.int64, int(more.sum()))
        self.table = (np.append(flat, self.ids_by_rank[joined]), np.append(lengths, more),
                      np.append(starts, len(flat) + np.cumsum(more) - more))
        known, at = np.append(self.known, codes), np.append(self.known_at, len(lengths) + np.arange(len(codes)))
        order = np.argsort(known, kind="stable")
        self.known, self.known_at = known[order], at[order]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return gather(self.token_data, self.token_start[ids], self.token_length[ids])

    def round_trip(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, str]]:
        """Ids and decoded text of every text of a slice."""
        raw = data.tobytes()
        ids, ends = self.encode_slice(data, bounds) if len(data) else (np.zeros(0, np.uint32), np.zeros_like(bounds))
        decoded = self.decode(ids)
        sound = np.array_equal(decoded, data)
        back = decoded.tobytes()
        for i in range(len(bounds) - 1):
            part = raw[bounds[i]:bounds[i + 1]]
            if sound and not any(s.encode() in part for s in self.special):
                yield ids[ends[i]:ends[i + 1]], back[bounds[i]:bounds[i + 1]].decode("utf-8", "replace")
            else:
                own = self.encode_text(part.decode())
                yield own, self.decode(own).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(definition: str) -> FragmentCoder:
    return FragmentCoder(definition)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` for every document.

    ``definition`` is the content of the tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                pairs = list(own.round_trip(texts.data, texts.bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(pairs)),
                     pa.array([i.astype("<u4").tobytes() for i, _ in pairs], pa.binary()),
                     pa.array([t for _, t in pairs], pa.string())], ["doc_id", "ids", "decoded"])
        own.forget()

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        giving_back(encode), "doc_id long, ids binary, decoded string")
