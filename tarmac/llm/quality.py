"""Quality score from supervised subword embeddings.

Words and character n-grams are hashed to learned vectors; a document is the mean
of its vectors, and a softmax layer gives the probability of good quality.  A word
that repeats the one before it, and its n-grams, share one vector of their own, so
stuttering text is recognised in any language.

The layers are linear up to the softmax.  For scoring they fold into one number
per bucket, and a document costs one look-up per term.

Defined results: a null or empty text has no terms and gets the score of the bias;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm.wordhash import ByteHasher, Texts, find_words, gather, mix, text_slices

BUCKETS = 2 ** 18
_AGAIN = 0


def slice_terms(texts: Texts, hasher: ByteHasher, grams: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, then of each n-gram length, every time with the bounds per text."""
    words = find_words(texts, hasher, lower=True)
    buckets = 1 + (words.codes % np.uint64(BUCKETS - 1)).astype(np.int64)
    again = np.append(False, words.codes[1:] == words.codes[:-1])[:len(buckets)]
    again[words.bounds[:-1][words.bounds[:-1] < len(buckets)]] = False
    yield np.where(again, _AGAIN, buckets), words.bounds
    repeated = np.zeros(len(texts.data) + 1, dtype=np.int8)
    repeated[words.start[again]] = 1
    repeated[words.end[again]] -= 1
    repeated = np.cumsum(repeated, dtype=np.int8) > 0
    sums = hasher.prefix(texts.data)
    for n in grams:
        start = np.arange(max(0, len(texts.data) - n + 1))
        last = np.repeat(texts.bounds[1:], np.diff(texts.bounds))[:len(start)]
        start = start[start + n <= last]
        codes = mix(hasher.ranges(sums, start, start + n) + np.uint64(n))
        buckets = 1 + (codes % np.uint64(BUCKETS - 1)).astype(np.int64)
        yield np.where(repeated[start], _AGAIN, buckets), np.searchsorted(start, texts.bounds)


def counted_terms(column: pa.ChunkedArray | pa.Array, grams: tuple[int, ...]) -> Iterator[tuple]:
    """Per slice: distinct buckets of each text, their share of the text's terms, and bounds per text."""
    hasher = ByteHasher()
    for texts in text_slices(column, 1 << 18):
        n = len(texts.bounds) - 1
        keys = np.sort(np.concatenate([
            np.repeat(np.arange(n), np.diff(bounds)) * BUCKETS + buckets
            for buckets, bounds in slice_terms(texts, hasher, grams)]))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        counts, keys = np.diff(np.append(first, len(keys))), keys[first]
        text = keys // BUCKETS
        total = np.bincount(text, counts, n)
        yield keys % BUCKETS, (counts / total[text]).astype(np.float32), np.searchsorted(text, np.arange(n + 1))


@dataclass
class SubwordClassifier:
    """Vectors per bucket, output weights per class (poor, good) and class biases."""

    grams: tuple[int, ...]
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def folded(self) -> FoldedClassifier:
        return FoldedClassifier(self.grams, self.vectors @ (self.output[1] - self.output[0]),
                                float(self.bias[1] - self.bias[0]))


@dataclass
class FoldedClassifier:
    """The log-odds of good quality that each bucket adds."""

    grams: tuple[int, ...]
    odds: np.ndarray
    bias: float

    def score(self, column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        hasher, out = ByteHasher(), [np.zeros(0)]
        for texts in text_slices(column):
            total, terms = 0.0, 0
            for buckets, bounds in slice_terms(texts, hasher, self.grams):
                total = total + np.diff(np.append(0, np.cumsum(self.odds[buckets], dtype=np.float64))[bounds])
                terms = terms + np.diff(bounds)
            out.append(1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(terms, 1), -30, 30))))
        return np.concatenate(out)


def train(buckets: np.ndarray, shares: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
          grams: tuple[int, ...], dimensions: int = 8, epochs: int = 10, rate: float = 0.05,
          batch: int = 64, seed: int = 7) -> SubwordClassifier:
    """Fit vectors and output layer by stochastic gradient steps scaled per bucket (Adagrad).

    Both classes weigh the same in the loss, however rare one is.
    """
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    vectors = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    output = rng.normal(0, 0.5, (2, dimensions)).astype(np.float32)
    bias = np.zeros(2)
    class_weight = 0.5 / np.array([1 - share, share])
    seen, seen_output = np.full((BUCKETS, 1), 1e-8, np.float32), np.full(output.shape, 1e-8, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            lengths = bounds[rows + 1] - bounds[rows]
            terms, weights = gather(buckets, bounds[rows], lengths), gather(shares, bounds[rows], lengths)
            text = np.repeat(np.arange(len(rows)), lengths)
            part = vectors[terms] * weights[:, None]
            mean = np.column_stack([np.bincount(text, p, len(rows)) for p in part.T])
            logits = mean @ output.T + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows].astype(int)] -= 1
            error *= class_weight[labels[rows].astype(int)][:, None]
            pull, step = error @ output, error.T @ mean / len(rows)
            used, inverse = np.unique(terms, return_inverse=True)
            gradient = np.column_stack([np.bincount(inverse, weights * p[text], len(used)) for p in pull.T])
            seen[used] += np.mean(gradient ** 2, axis=1, keepdims=True)
            vectors[used] -= rate * gradient / np.sqrt(seen[used])
            seen_output += step ** 2
            output -= rate * step / np.sqrt(seen_output)
            bias -= rate * error.mean(axis=0)
    return SubwordClassifier(grams, vectors, output, bias)


def train_quality(sample: DataFrame, grams: tuple[int, ...] = (3,), **settings) -> FoldedClassifier:
    """Fit on a DataFrame of ``text`` and ``label`` that is small enough for one machine.

    Tasks reduce the texts to counted terms; only those are gathered.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for buckets, shares, bounds in counted_terms(batch.column("text"), grams):
                ends = pa.array(bounds, pa.int32())
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.array(buckets, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(shares, pa.float32())),
                     batch.column("label").slice(done, n)], ["terms", "shares", "label"])
                done += n

    rows = sample.mapInArrow(reduce, "terms array<int>, shares array<float>, label double").toArrow()
    terms = rows["terms"].combine_chunks()
    bounds = np.append(0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False)))
    shares = rows["shares"].combine_chunks().flatten().to_numpy()
    return train(terms.flatten().to_numpy(), shares, bounds, rows["label"].to_numpy(), grams, **settings).folded()


def score_quality(docs: DataFrame, model: FoldedClassifier) -> DataFrame:
    """``docs`` with a column ``quality`` between 0 and 1 (it replaces one of that name)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "quality"])
    packed = docs.select(whole.alias("doc"), "text")
    schema = StructType([packed.schema["doc"], StructField("quality", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(shared.value.score(batch.column("text")))], ["doc", "quality"])

    return packed.mapInArrow(score, schema).select("doc.*", "quality")
