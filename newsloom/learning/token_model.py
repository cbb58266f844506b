"""A linear token classifier over context features, with distributed training and inference.

Spark tokenizes the texts, shards the examples and averages the shards' weights after each pass
(iterative parameter mixing; McDonald, Hall and Mann, 2010). Each task processes whole Arrow batches
with NumPy. Feature hashing keeps the model size fixed regardless of the data.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from newsloom.functions.text import tokens
from newsloom.workspace import cached, save

FEATURE_BITS = 18
N_SHARDS = 4
EXAMPLES_PER_SHARD = 50_000

_WORD, _SHAPE, _END2, _END3, _END4 = range(5)
# Each template combines (attribute, offset) pairs, with offsets relative to the token being classified.
_FEATURE_TEMPLATES = [
    *[[(_WORD, offset)] for offset in range(-4, 5)],
    *[[(_WORD, offset), (_WORD, offset + 1)] for offset in (-2, 1)],
    *[
        [(_SHAPE, 0), (_SHAPE, side), (_WORD, 2 * side), (_WORD, 3 * side)]
        for side in (-1, 1)
    ],
    *[[(_SHAPE, 0), (_SHAPE, side), (_WORD, 2 * side)] for side in (-1, 1)],
    *[[(_SHAPE, 0), (_WORD, side)] for side in (-1, 1)],
    *[[(_SHAPE, 0), (suffix, 0)] for suffix in (_END2, _END3, _END4)],
    *[[(_SHAPE, 0), (_END2, side)] for side in (-1, 1)],
    [(_WORD, -1), (_WORD, 1)],
    [(_SHAPE, -1), (_SHAPE, 0), (_SHAPE, 1)],
    [(_SHAPE, 0)],
]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKEN_CACHE_SIZE = 2**17
_TOKENS_PER_SLICE = 2**13
_TOKENS_PER_STEP = 512
_LEARNING_RATE = 0.3
_DROPOUT = 0.3


def _attributes(token: str) -> list[int]:
    word = token.lower()
    shape = "".join(
        "X" if c.isupper() else "x" if c.isalpha() else "9" if c.isnumeric() else c
        for c in token
    )
    return [
        crc32(value.encode())
        for value in (
            word,
            re.sub(r"(.)\1+", r"\1\1", shape),
            word[-2:],
            word[-3:],
            word[-4:],
        )
    ]


def _token_positions(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's position within its text and the length of that text."""
    lengths = texts.value_lengths().fill_null(0).to_numpy()
    return np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    ), np.repeat(lengths, lengths)


def _iter_token_slices(n_tokens: int) -> Iterator[slice]:
    """Split a batch's tokens into slices whose arrays fit in the CPU cache."""
    return (
        slice(start, start + _TOKENS_PER_SLICE)
        for start in range(0, n_tokens, _TOKENS_PER_SLICE)
    )


def _extract_features(
    texts: pa.ListArray, get_attributes: Callable[[str], list[int]] = _attributes
) -> np.ndarray:
    """Return hashed feature indices with shape ``(n_templates, n_tokens)``."""
    encoded = texts.flatten().dictionary_encode()
    vocabulary = [*encoded.dictionary.to_numpy(zero_copy_only=False), ""]
    attribute_table = np.array(
        [get_attributes(token) for token in vocabulary], np.uint64
    ).T.copy()
    ids, (positions, lengths) = encoded.indices.to_numpy(), _token_positions(texts)
    context_ids = {
        d: np.where(
            (positions + d >= 0) & (positions + d < lengths), np.roll(ids, -d), -1
        )
        for d in range(-4, 5)
    }
    features = np.empty((len(_FEATURE_TEMPLATES), len(ids)), np.int32)
    components = {
        component for template in _FEATURE_TEMPLATES for component in template
    }
    for chunk in _iter_token_slices(len(ids)):
        values = {
            (attribute, d): attribute_table[attribute].take(context_ids[d][chunk])
            for attribute, d in components
        }
        for template_idx, template in enumerate(_FEATURE_TEMPLATES):
            hashed = np.uint64((template_idx + 1) << 32)
            for component in template:
                hashed = (hashed ^ values[component]) * _HASH_MULTIPLIER
            features[template_idx, chunk] = hashed >> np.uint64(64 - FEATURE_BITS)
    return features


def _compute_logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum each token's feature weights into logits with shape ``(n_tokens, n_classes)``."""
    logits = np.zeros((features.shape[1], weights.shape[1]), weights.dtype)
    for chunk in _iter_token_slices(len(logits)):
        for feature_ids in features[:, chunk]:
            logits[chunk] += weights.take(feature_ids, axis=0)
    return logits


def _train_shard(
    batches: Iterator[pa.RecordBatch], start: Broadcast, seed: int
) -> Iterator[pa.RecordBatch]:
    """Run two epochs of softmax regression with AdaGrad. Dropout encourages using context over memorising words."""
    # Append a row of zeros for dropped features to index into.
    weights = np.pad(start.value, ((0, 1), (0, 0)))
    rng = np.random.default_rng(seed)
    grad_sq_sums = np.ones(len(weights), np.float32)
    feature_counts = np.zeros(len(weights), np.int64)
    scratch = np.empty(len(weights), np.int32)
    get_attributes = lru_cache(_TOKEN_CACHE_SIZE)(_attributes)
    for batch in batches:
        features, labels = (
            _extract_features(batch["tokens"], get_attributes).T.copy(),
            batch["labels"].flatten().to_numpy(),
        )
        feature_counts += np.bincount(features.ravel(), minlength=len(weights))
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(2)])
        for minibatch in np.array_split(
            order, math.ceil(len(order) / _TOKENS_PER_STEP)
        ):
            active_features = features.take(minibatch, axis=0).T.astype(
                np.intp, order="C"
            )
            keep_mask = rng.random(active_features.shape) >= _DROPOUT
            errors = _softmax(
                weights.take((active_features + 1) * keep_mask - 1, axis=0).sum(axis=0)
            )
            errors[np.arange(len(minibatch)), labels[minibatch]] -= 1
            keep_idx = np.flatnonzero(keep_mask)
            feature_ids, inverse = _factorize(active_features.take(keep_idx), scratch)
            token_idx = keep_idx % len(minibatch)
            gradient = np.stack(
                [
                    np.bincount(inverse, error[token_idx])
                    for error in errors.T.astype(float, order="C")
                ]
            )
            grad_sq_sums[feature_ids] = updated_sums = (
                grad_sq_sums[feature_ids] + (gradient**2).sum(axis=0)
            ).astype(np.float32)
            gradient *= _LEARNING_RATE
            gradient /= np.sqrt(updated_sums).astype(float)
            _subtract_rows(weights, feature_ids, gradient.T)
    seen_features = feature_counts.nonzero()[0]
    columns = {f"w{i}": column for i, column in enumerate(weights[seen_features].T)}
    yield pa.record_batch(
        {"feature": seen_features, "uses": feature_counts[seen_features], **columns}
    )


def _factorize(
    values: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unsorted distinct ``values`` and inverse indices. ``scratch`` needs one slot per possible value."""
    indices = np.arange(len(values), dtype=scratch.dtype)
    scratch[values] = indices
    distinct = values.compress(scratch[values] == indices)
    scratch[distinct] = indices[: len(distinct)]
    return distinct, scratch[values].astype(np.intp)


def _subtract_rows(matrix: np.ndarray, rows: np.ndarray, deltas: np.ndarray) -> None:
    """Apply ``matrix[rows] -= deltas``, writing each row as a single element for speed."""
    updated = (matrix.take(rows, axis=0) - deltas).astype(matrix.dtype, order="C")
    row_dtype = f"V{matrix.strides[0]}"
    matrix.view(row_dtype).put(rows, updated.view(row_dtype))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _to_dense_matrix(weights: DataFrame) -> np.ndarray:
    """Collect ``feature`` and per-class weights into a dense matrix. The input has at most 2**FEATURE_BITS rows."""
    feature_ids, *columns = (column.to_numpy() for column in weights.toArrow().columns)
    matrix = np.zeros((2**FEATURE_BITS, len(columns)), np.float32)
    matrix[feature_ids] = np.column_stack(columns)
    return matrix


def _tagged_tokens(
    texts: pa.ListArray,
    classes: list[str],
    found: np.ndarray,
    best: np.ndarray,
    confidence: np.ndarray,
) -> tuple[np.ndarray, dict]:
    """Return the token indices ``found`` and their ``TokenModel.tag`` columns, given class indices ``best``."""
    return found, {
        "pos": _token_positions(texts)[0][found].astype(np.int32),
        "token": texts.flatten().take(found),
        "tag": pa.array(classes).take(best),
        "confidence": confidence,
    }


def _tagged_spans(
    texts: pa.ListArray,
    classes: list[str],
    found: np.ndarray,
    best: np.ndarray,
    confidence: np.ndarray,
    continues: np.ndarray,
) -> tuple[np.ndarray, dict]:
    """Return the token indices in ``found`` that start a span, and the ``TokenModel.spans`` columns."""
    positions = _token_positions(texts)[0][found].astype(np.int32)
    is_start = ~(continues[best] & (positions > 0) & (np.diff(found, prepend=-2) == 1))
    offsets = np.append(np.flatnonzero(is_start), len(found)).astype(np.int32)
    # Break confidence ties by taking the class that sorts last alphabetically.
    confidence_order = np.lexsort(
        (np.argsort(np.argsort(classes))[best], confidence, is_start.cumsum())
    )
    span_tokens = pa.ListArray.from_arrays(offsets, texts.flatten().take(found))
    return found[is_start], {
        "start_pos": positions[is_start],
        "n_tokens": np.diff(offsets),
        "span": pc.binary_join(
            span_tokens, pa.scalar(" ", span_tokens.type.value_type)
        ),
        "tag": pa.array(classes).take(best[confidence_order[offsets[1:] - 1]]),
    }


@dataclass(frozen=True)
class TokenModel:
    """Weights per hashed feature and class. The first class is the background and is omitted from the output."""

    classes: Sequence[str]
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        classes: Sequence[str],
        model_path: str,
        n_shards: int | None = None,
        n_passes: int = 4,
    ) -> TokenModel:
        """Train on rows of ``sample_id``, ``tokens`` and ``labels`` (one class index per token).

        Saves the model to ``model_path`` and returns the reloaded copy. The result depends on
        ``n_shards``, the number of parallel training tasks, but not on the cluster. The default is the
        smallest multiple of ``N_SHARDS`` that averages at most ``EXAMPLES_PER_SHARD`` examples per shard.
        """
        spark = examples.sparkSession
        weight_cols = [f"w{i}" for i in range(len(classes))]
        schema = ", ".join(
            ["feature bigint, uses bigint", *(f"{name} float" for name in weight_cols)]
        )
        # Weight by feature count so that averaging does not dilute words seen by only one shard.
        weighted_means = [
            expr(f"float(sum(uses * {name}) / sum(uses)) AS `{tag}`")
            for name, tag in zip(weight_cols, classes)
        ]

        weights = np.zeros((2**FEATURE_BITS, len(classes)), np.float32)
        non_empty_df = examples.filter(size("tokens") > 0)
        if n_shards is None:
            n_shards = N_SHARDS * max(
                1, math.ceil(non_empty_df.count() / (N_SHARDS * EXAMPLES_PER_SHARD))
            )
        with cached(
            non_empty_df.repartition(n_shards, "sample_id").sortWithinPartitions(
                "sample_id"
            )
        ) as shards:
            for pass_idx in range(n_passes):
                broadcast_weights = spark.sparkContext.broadcast(weights)
                shard_weights = shards.mapInArrow(
                    partial(_train_shard, start=broadcast_weights, seed=pass_idx),
                    schema,
                )
                averaged_weights = shard_weights.groupBy("feature").agg(*weighted_means)
                if pass_idx < n_passes - 1:
                    weights = _to_dense_matrix(averaged_weights)
            save(averaged_weights, model_path)
        return cls.load(spark, model_path)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> TokenModel:
        """Load a saved model from ``model_path``."""
        weights_df = spark.read.parquet(model_path)
        return cls(weights_df.columns[1:], _to_dense_matrix(weights_df))

    def tag(self, texts: DataFrame) -> DataFrame:
        """Explode ``summary`` into one row per non-background token: ``pos``, ``token``, ``tag`` and ``confidence``."""
        return self._apply(
            texts, _tagged_tokens, "pos int, token string, tag string, confidence float"
        )

    def spans(self, texts: DataFrame, continuation_tags: Sequence[str]) -> DataFrame:
        """Explode ``summary`` into one row per ``span``, with ``start_pos``, ``n_tokens`` and ``tag``.

        A non-background token starts a new span unless its class is in ``continuation_tags`` and it directly
        follows another non-background token. Each span takes the tag of its highest-confidence token.
        """
        build_output = partial(
            _tagged_spans, continues=np.isin(self.classes, continuation_tags)
        )
        return self._apply(
            texts, build_output, "start_pos int, n_tokens int, span string, tag string"
        )

    def _apply(
        self,
        texts: DataFrame,
        build_output: Callable[..., tuple[np.ndarray, dict]],
        schema: str,
    ) -> DataFrame:
        """Classify all tokens. ``build_output`` returns the token indices to emit and their ``schema`` columns."""
        classes = list(self.classes)
        broadcast_weights = texts.sparkSession.sparkContext.broadcast(self.weights)

        def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            get_attributes = lru_cache(_TOKEN_CACHE_SIZE)(_attributes)
            for batch in batches:
                texts = batch["tokens"]
                logits = _compute_logits(
                    broadcast_weights.value, _extract_features(texts, get_attributes)
                )
                predictions = logits.argmax(axis=1)
                tagged_idx = predictions.nonzero()[0]
                output_idx, output_cols = build_output(
                    texts,
                    classes,
                    tagged_idx,
                    predictions[tagged_idx],
                    _softmax(logits[tagged_idx]).max(axis=1),
                )
                rows = batch.drop_columns("tokens").take(
                    texts.value_parent_indices().take(output_idx)
                )
                yield pa.record_batch(
                    {**dict(zip(rows.column_names, rows.columns)), **output_cols}
                )

        tokenized_df = texts.withColumn("tokens", tokens("summary")).drop("summary")
        return tokenized_df.mapInArrow(
            tag_batches, f"{texts.drop('summary').schema.toDDL()}, {schema}"
        )
