"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Each text becomes the set of its character n-grams, hashed to a fixed number of
buckets.  A bucket's feature value is its log-count ratio: how much more often toxic
examples have it than clean ones.  A logistic regression over those values, scaled to
unit length per text, gives the score.

The ratios count all examples.  The regression itself is fitted on at most
``max_examples`` of them, picked by a hash of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.llm.words import IS_SEPARATOR, LOWER_ASCII, blocks

NGRAM = 5
BUCKET_BITS = 18
#: Only buckets whose shares differ by so many standard errors take part, at most ``MAX_FEATURES`` of them.
LEAST_DIFFERENCE = 3.0
MAX_FEATURES = 1 << 14
MAX_EXAMPLES = 8000
STEPS = 200
_PLAIN = np.where(IS_SEPARATOR, np.uint8(0x20), LOWER_ASCII)


class ToxicityModel(NamedTuple):
    """Per bucket the weight times its ratio, and the squared ratio; both 0 for buckets without a say."""

    weight: np.ndarray
    square: np.ndarray
    bias: float


def _ngrams(data: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Buckets of the n-grams of one text's characters, white space as spaces and A-Z in lower case; one space is put at each end."""
    text = (b" " + _PLAIN[data[begin:end]].tobytes() + b" ").decode()
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    count = max(0, len(points) + 1 - NGRAM)
    key = np.zeros(count, np.uint64)
    for i in range(NGRAM):
        key = key * np.uint64(0x100000001B3) + points[i : i + count]
    return (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _count(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For clean and toxic examples: how many there are, and how many have each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, have = np.zeros(2, np.int64), np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                for label, begin, end in zip(labels[block.first : block.stop], block.offsets[:-1], block.offsets[1:]):
                    have[label, np.unique(_ngrams(block.data, begin, end))] += 1
                    n[label] += 1
        for label in (0, 1):
            found = np.flatnonzero(have[label])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found) + 1, label, np.int32)), pa.array(np.append(found, -1)), pa.array(np.append(have[label][found], n[label]))], ["label", "bucket", "n"])

    # At most two rows for each bucket.
    rows = examples.mapInArrow(counted, "label int, bucket bigint, n bigint").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    n, have = np.zeros(2), np.zeros((2, 1 << BUCKET_BITS))
    label, bucket, count = (rows.column(c).to_numpy() for c in ("label", "bucket", "n"))
    n[label[bucket < 0]] = count[bucket < 0]
    have[label[bucket >= 0], bucket[bucket >= 0]] = count[bucket >= 0]
    return n, have


def train_toxicity(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fit a model on ``examples`` (text, label), label 1 for toxic and 0 for clean.

    Rows with a null or other label are left out; a null text counts as empty.  With
    no examples, or with one class only, all texts get about the same score, on the
    side of the larger class and clean in doubt.
    """
    examples = examples.select("text", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    n, have = _count(examples)
    clean, toxic = (have + 1) / (n[:, None] + 2)
    ratio = np.log(toxic / clean)
    apart = np.abs(toxic - clean) / np.sqrt(toxic / (n[1] + 2) + clean / (n[0] + 2))
    chosen = np.argsort(-apart, kind="stable")[:MAX_FEATURES]
    chosen = chosen[apart[chosen] >= LEAST_DIFFERENCE]
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = [np.unique(place[_ngrams(block.data, a, b)]) for a, b in zip(block.offsets[:-1], block.offsets[1:])]
                found = [x[x >= 0] for x in found]
                ends = np.cumsum([0] + [len(x) for x in found]).astype(np.int32)
                of_text = [batch.column(c).slice(block.first, len(found)) for c in ("place", "label")]
                yield pa.RecordBatch.from_arrays([*of_text, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], ["place", "label", "features"])

    share = min(1.0, max_examples / max(1, n.sum()))
    sample = examples.withColumn("place", F.xxhash64("text")).where(F.pmod("place", F.lit(1 << 20)) <= int(share * (1 << 20)))
    # In the order of their hashes, so that the same examples are picked however they are partitioned.
    rows = sample.mapInArrow(features, "place bigint, label int, features array<int>").orderBy("place", "label").limit(max_examples).toArrow().combine_chunks()
    label = rows.column("label").to_numpy()
    lists = rows.column("features").combine_chunks()
    weight, bias = _fit(lists, label, ratio[chosen], np.log((n[1] + 0.5) / (n[0] + 1)))
    model = ToxicityModel(np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS), bias)
    model.weight[chosen], model.square[chosen] = weight * ratio[chosen], ratio[chosen] ** 2
    return model


def _fit(lists: pa.Array, label: np.ndarray, ratio: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Logistic regression by full-batch gradient steps with per-weight step sizes."""
    weight = np.zeros(len(ratio) + 1)
    weight[-1] = bias
    if not len(label):
        return weight[:-1], bias
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    feature = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy())
    value = ratio[feature]
    value = value / np.sqrt(np.bincount(row, value**2, len(label)) + 1e-12)[row]
    mean, square = np.zeros(len(weight)), np.zeros(len(weight))
    for step in range(1, STEPS + 1):
        z = np.bincount(row, weight[feature] * value, len(label)) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - label) / len(label)
        slope = np.append(np.bincount(feature, error[row] * value, len(ratio)) + 1e-4 * weight[:-1] / len(ratio), error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weight -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weight[:-1], float(weight[-1])


def toxicity_score(docs: DataFrame, model: ToxicityModel):
    """A column function that scores the texts of ``docs`` from 0 (clean) to 1 (toxic); null scores as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight, square, bias = shared.value
        active, out = square > 0, np.zeros(len(texts))
        for block in blocks(texts):
            for i, (begin, end) in enumerate(zip(block.offsets[:-1], block.offsets[1:]), block.first):
                found = _ngrams(block.data, begin, end)
                found = np.unique(found[active[found]])
                out[i] = weight[found].sum() / np.sqrt(square[found].sum() + 1e-12)
        return pa.array(1 / (1 + np.exp(-np.clip(out + bias, -50, 50))))

    return score
