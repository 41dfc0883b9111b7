"""A quality classifier on supervised subword embeddings (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017).

Words, word bigrams and character n-grams are hashed to rows of a learned embedding table. A text is represented by
its mean embedding, which a softmax layer maps to label probabilities. Training runs stochastic gradient descent
(SGD) in NumPy on a bounded sample: shards are trained in parallel, and their parameters are averaged after each
epoch. Scoring needs no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from mirante.llm.arrays import mix, counts_to_offsets, sum_segments
from mirante.llm.tables import stored
from mirante.llm.texts import (
    WHITESPACE_SPLIT_TABLE,
    TextBatch,
    iter_text_slices,
    map_text_column,
    broadcast_cached,
    split_words,
)
from mirante.workspace import release_materialized

HASH_BITS, DIMENSIONS, LABELS = 16, 8, 2
NGRAM_SIZES = (2, 3, 4)

# Maximum number of labelled training rows, and the target number of rows per task.
SAMPLE_ROWS, SHARD_ROWS = 12_000, 2_000
EPOCHS = 4

# Learning rates. An embedding has a tiny weight in any one text, while the output layer gets the full gradient.
VECTOR_RATE, OUTPUT_RATE = 40.0, 0.02

# Constant for Knuth's 32-bit multiplicative hash.
HASH_MULTIPLIER = np.uint32(2654435761)


class Model(NamedTuple):
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls) -> "Model":
        output = (
            np.random.default_rng(0)
            .normal(size=(DIMENSIONS, LABELS))
            .astype(np.float32)
        )
        return cls(
            np.zeros((2**HASH_BITS, DIMENSIONS), np.float32),
            output,
            np.zeros(LABELS, np.float32),
        )


class Features(NamedTuple):
    """Embedding table row indices for a batch of texts, with ``offsets`` marking the text boundaries."""

    rows: np.ndarray
    offsets: np.ndarray


def features(texts: TextBatch) -> list[Features]:
    """Extract equally weighted feature groups: words, word bigrams, and character n-grams of each size."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    hashes = words.hashes()
    next_hashes = np.roll(hashes, -1)
    next_hashes[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = 0
    # Hash a bigram by the difference of its word hashes, so all doubled words share one embedding, even unseen ones.
    groups = [
        Features(mix(values) >> 64 - HASH_BITS, words.offsets)
        for values in (hashes, next_hashes - hashes)
    ]

    strings = [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()]
    padding = " " * (max(NGRAM_SIZES) - 1)
    code_points = np.frombuffer(
        padding.join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    offsets = counts_to_offsets([len(string) + len(padding) for string in strings])
    ngram_hashes = np.zeros(offsets[-1], np.uint32)
    for size in range(1, max(NGRAM_SIZES) + 1):
        ngram_hashes = (
            ngram_hashes + code_points[size - 1 : size - 1 + len(ngram_hashes)]
        ) * HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            groups.append(Features(ngram_hashes >> 32 - HASH_BITS, offsets))
    return groups


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def predict_proba(model: Model, texts: TextBatch) -> np.ndarray:
    """Return the probability of label 1 for each text.

    Averaging commutes with the output layer, and only the difference between the two logits matters. Each embedding
    is therefore projected to a scalar first, which is several times faster than averaging full vectors.
    """
    margins = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    groups = features(texts)
    means = [
        sum_segments(margins.take(rows), offsets, np.float64) / np.diff(offsets).clip(1)
        for rows, offsets in groups
    ]
    return softmax(model.bias + np.outer(np.mean(means, axis=0), [0, 1]))[:, 1]


def build_feature_bags(texts: TextBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct embedding row indices and their weights in its mean embedding."""
    groups, bags = features(texts), []
    for text_index in range(texts.count):
        rows_by_group = [
            rows[offsets[text_index] : offsets[text_index + 1]]
            for rows, offsets in groups
        ]
        sizes = np.array([len(rows) for rows in rows_by_group])
        occurrence_weights = np.repeat(1 / sizes.clip(1) / len(groups), sizes)
        weights = np.bincount(
            np.concatenate(rows_by_group).astype(np.int64), occurrence_weights
        )
        rows = np.flatnonzero(weights > 0).astype(np.int32)
        bags.append((rows, weights[rows].astype(np.float32)))
    return bags


def run_sgd_epoch(
    model: Model,
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    epoch: int,
) -> Model:
    """Run one epoch (zero-indexed) of at least ``SHARD_ROWS`` steps. Learning rates decay to zero over all epochs."""
    vectors, output, bias = (param.copy() for param in model)
    order = np.random.default_rng(epoch).permutation(
        max(SHARD_ROWS, len(examples))
    ) % len(examples)
    for step, example_index in enumerate(order):
        decay = 1 - (epoch + step / len(order)) / EPOCHS
        rows, weights = examples[example_index]
        embeddings = vectors.take(rows, axis=0)
        mean_embedding = weights @ embeddings
        error = softmax(mean_embedding @ output + bias)
        error[labels[example_index]] -= 1
        vectors[rows] = embeddings - np.outer(
            weights, decay * VECTOR_RATE * output @ error
        )
        output -= decay * OUTPUT_RATE * np.outer(mean_embedding, error)
        bias -= decay * OUTPUT_RATE * error
    return Model(vectors, output, bias)


def _run_distributed_epoch(
    sample: DataFrame, num_shards: int, model: Model, epoch: int
) -> Model:
    get_model = broadcast_cached(sample.sparkSession, model)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        examples = [
            bag
            for _, texts in iter_text_slices(shard["text"].combine_chunks())
            for bag in build_feature_bags(texts)
        ]
        shard_model = run_sgd_epoch(
            get_model(), examples, shard["label"].to_numpy(), epoch
        )
        return pa.table(
            {name: [param.tobytes()] for name, param in shard_model._asdict().items()}
        )

    sharded = sample.withColumn(
        "shard", expr(f"int(pmod(draw, {num_shards}))")
    ).repartitionById(num_shards, "shard")
    models = (
        sharded.groupBy("shard")
        .applyInArrow(fit_shard, "vectors binary, output binary, bias binary")
        .collect()
    )
    means = (
        np.mean([np.frombuffer(blob, np.float32) for blob in blobs], axis=0)
        for blobs in zip(*sorted(models))
    )
    return Model(*(mean.reshape(param.shape) for mean, param in zip(means, model)))


def train(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> Model:
    """Train a model on the binary ``label`` (0 or 1) of at most ``sample_rows`` documents, sampled by id hash.

    Other labels, labels without a document, null ids and duplicate rows are ignored. Null text is treated as empty.
    With no training examples, the model scores every text 0.5. Training is deterministic.
    """
    valid = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").selectExpr(
        "doc_id", "CAST(label AS int) AS label"
    )
    valid = valid.join(documents.select("doc_id").hint("merge"), "doc_id", "semi")
    sampled_labels = (
        valid.distinct()
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "label")
        .limit(sample_rows)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = stored(
        labelled.groupBy("draw", "label").agg(F.max("text").alias("text")),
        "training-sample",
    )
    model = Model.untrained()
    num_shards = -(-sample.count() // SHARD_ROWS)
    for epoch in range(EPOCHS if num_shards else 0):
        model = _run_distributed_epoch(sample, num_shards, model, epoch)
    release_materialized(sample)
    return model


def quality_score(spark: SparkSession, model: Model, text: Column) -> Column:
    """Return a column with the probability of label 1 for each full text. Null text is scored as empty."""
    get_model = broadcast_cached(spark, model)
    return map_text_column(
        text, lambda texts: pa.array(predict_proba(get_model(), texts)), "double"
    )


def drop_low_quality(documents: DataFrame, model: Model, min_score: float) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return documents.where(
        quality_score(documents.sparkSession, model, col("text")) >= min_score
    )
