"""Toxicity score from a factorization machine over hashed terms.

A document is the set of its words and word beginnings.  Besides a weight, every
term has a short vector; the product of two vectors weighs the pair, so an insult
next to a group's name counts for more than both alone.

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

from tarmac.llm.wordhash import ByteHasher, find_words, gather, giving_back, mix, text_slices

BUCKETS = 2 ** 20
_BEGINNING = 4


def document_terms(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashed terms of each text: buckets in order of texts, and their bounds per text."""
    hasher = ByteHasher()
    for texts in text_slices(column):
        words = find_words(texts, hasher, lower=True)
        sums = hasher.prefix(np.where((texts.data >= 65) & (texts.data <= 90), texts.data + 32, texts.data))
        starts = mix(hasher.ranges(sums, words.start, np.minimum(words.end, words.start + _BEGINNING)) + np.uint64(1))
        n = len(texts.bounds) - 1
        text = np.repeat(np.arange(n), np.diff(words.bounds))
        bucket = np.concatenate([words.codes, starts]) % np.uint64(BUCKETS)
        keys = np.sort(np.concatenate([text, text]) * BUCKETS + bucket.astype(np.int64))
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        yield keys % BUCKETS, np.searchsorted(keys, np.arange(n + 1) * BUCKETS)


@dataclass
class FactorizationMachine:
    """Weights and pair vectors of the terms seen often enough; ``place`` maps buckets to them."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        at = self.place[buckets]
        known = at > 0
        ends = np.append(0, np.cumsum(known))[bounds]
        return 1 / (1 + np.exp(-self.margins(at[known], ends)[0]))

    def margins(self, at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds per text, and the vector sums that training needs."""
        sums = np.zeros((len(bounds) - 1, self.vectors.shape[1] + 2), dtype=np.float32)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            v = self.vectors[at]
            each = np.column_stack([v, self.weights[at], np.einsum("ij,ij->i", v, v)])
            sums[filled] = np.add.reduceat(each, bounds[filled], axis=0)
        pairs = np.einsum("ij,ij->i", sums[:, :-2], sums[:, :-2]) - sums[:, -1]
        return np.clip(self.bias + sums[:, -2] + pairs / 2, -30, 30), sums[:, :-2]


def train(buckets: np.ndarray, bounds: np.ndarray, labels: np.ndarray, factors: int = 4, epochs: int = 12,
          rate: float = 0.02, decay: float = 1e-4, least_docs: int = 5, least_lift: float = 5.0,
          batch: int = 256, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batch gradient steps (Adam) on the logistic loss.

    Terms of fewer than ``least_docs`` labelled documents are ignored, and those whose
    share of toxic documents is within ``least_lift`` standard deviations of the overall
    share: in long texts, thousands of chance weights would drown the few that matter.
    """
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    seen = np.bincount(buckets, minlength=BUCKETS)
    toxic = np.bincount(buckets, np.repeat(labels, np.diff(bounds)), BUCKETS)
    lift = np.abs(toxic - seen * share) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    often = np.flatnonzero((seen >= least_docs) & (lift >= least_lift))
    place = np.zeros(BUCKETS, dtype=np.int32)
    place[often] = np.arange(1, len(often) + 1)
    at = place[buckets]
    known = at > 0
    bounds, at = np.append(0, np.cumsum(known))[bounds], at[known]
    size = len(often) + 1
    table = np.zeros((size, factors + 1), dtype=np.float32)
    table[:, :factors] = rng.normal(0, 0.01, (size, factors))
    model = FactorizationMachine(place, float(np.log(share / (1 - share))), table[:, factors], table[:, :factors])
    first, second = np.zeros_like(table), np.zeros_like(table)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            rows, step = order[i:i + batch], step + 1
            lengths = bounds[rows + 1] - bounds[rows]
            terms = gather(at, bounds[rows], lengths)
            margin, sums = model.margins(terms, np.append(0, np.cumsum(lengths)))
            error = (1 / (1 + np.exp(-margin)) - labels[rows]).astype(np.float32) / len(rows)
            each = np.repeat(error, lengths)
            used, inverse = np.unique(terms, return_inverse=True)
            pull = np.column_stack([each[:, None] * (np.repeat(sums, lengths, axis=0) - model.vectors[terms]), each])
            gradient = np.column_stack([np.bincount(inverse, p, len(used)) for p in pull.T]) + decay * table[used]
            first[used] = 0.9 * first[used] + 0.1 * gradient
            second[used] = 0.99 * second[used] + 0.01 * gradient ** 2
            warm = np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            table[used] -= rate * warm * first[used] / (np.sqrt(second[used]) + 1e-6)
    return model


def collect_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms, bounds and labels of a bounded labelled sample; tasks reduce texts to terms first."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for buckets, bounds in document_terms(batch.column("text")):
                terms = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(buckets, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [terms, batch.column("label").slice(done, len(terms))], ["terms", "label"])
                done += len(terms)

    rows = sample.mapInArrow(giving_back(reduce), "terms array<int>, label double").toArrow()
    terms = rows["terms"].combine_chunks()
    lengths = terms.value_lengths().to_numpy(zero_copy_only=False)
    return terms.flatten().to_numpy(), np.append(0, np.cumsum(lengths)), rows["label"].to_numpy()


def train_toxicity(sample: DataFrame, **settings) -> FactorizationMachine:
    """Fit on a DataFrame of ``text`` and ``label`` that is small enough for one machine."""
    buckets, bounds, labels = collect_terms(sample)
    return train(buckets, bounds, labels, **settings)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1 (it replaces one of that name)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "toxicity"])
    packed = docs.select(whole.alias("doc"), "text")
    schema = StructType([packed.schema["doc"], StructField("toxicity", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(*terms) for terms in document_terms(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(np.concatenate(scores or [np.zeros(0)]).astype(np.float64))],
                ["doc", "toxicity"])

    return packed.mapInArrow(giving_back(score), schema).select("doc.*", "toxicity")
