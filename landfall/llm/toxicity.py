"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a logistic regression on counts of lowercased words and word stems. Weights are non-negative, so benign
words cannot offset toxic ones. Training data tends to mention some groups mostly in abusive text, which would bias
the model against their names. To counter this, each labelled sentence with an identity term is paired with copies that
name other groups, and the squared logit difference is penalised (counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    to_byte_buffer,
    sliced_udf,
    slice_batches,
)
from landfall.llm.frames import settle, valid_text
from landfall.llm.training import Storable, sample_by_hash, sigmoid
from landfall.llm.words import Words, hash_byte_ranges

# Terms for identity groups. Terms in the same row can be swapped without changing whether a sentence is abusive.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
        "european",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "russian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# Word prefixes of these byte lengths are also features, so the model generalises across inflections of an insult.
_STEM_BYTES = (4, 5, 7)
# Counts are normalised by the square root of text length in these units, so incidental matches do not accumulate.
_PASSAGE_WORDS = 100
_AS_WORD_BYTE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_SENTENCE = re.compile(r"[^.!?\n]+")
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. Up to ``rows_per_class`` labelled documents per class are sampled by a hash of the id.

    ``features`` caps the number of weights, and ``counterfactuals`` the number of distinct feature deltas penalised.
    """

    rows_per_class: int = 4000
    features: int = 2048
    counterfactuals: int = 100_000
    swaps_per_sentence: int = 3
    counterfactual_weight: float = 1.0
    sparsity: float = 0.25
    iterations: int = 600
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel(Storable):
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Fit on ``docs`` with balanced class weights. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

        Other label values and null ids are ignored, and duplicate texts count once. For duplicate ids the maximum text
        is kept, so the sample size stays bounded. With no toxic examples every text scores near 0; with only toxic
        examples nothing can be learned and every text scores 0.5.
        """
        class_samples = [
            sample_by_hash(
                labels.filter(F.col("toxic") == toxic).select("doc_id"),
                settings.rows_per_class,
                settings.seed,
            ).withColumn("toxic", F.lit(bool(toxic)))
            for toxic in (0, 1)
        ]
        texts = docs.select("doc_id", valid_text().alias("text")).join(
            F.broadcast(class_samples[0].union(class_samples[1])), "doc_id"
        )
        sample = settle(
            texts.groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .drop("doc_id")
            .distinct()
        )
        n_toxic, n_clean = sample.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        if not (n_toxic and n_clean):
            return cls(np.empty(0, np.int64), np.empty(0), 0.0 if n_toxic else -10.0)

        features = _select_features(sample, n_toxic, n_clean, settings.features)
        training_rows = sample.mapInArrow(
            partial(_training_rows, features=features),
            f"{_SPARSE_ROW_SCHEMA}, toxic boolean",
        )
        deltas = sample.mapInArrow(
            partial(_counterfactual_changes, features=features, settings=settings),
            _SPARSE_ROW_SCHEMA,
        )
        delta_counts = (
            deltas.groupBy("columns", "values")
            .count()
            .orderBy(F.desc("count"), "columns", "values")
        )
        # A deterministic row order makes the floating-point sums, and therefore the model, bitwise reproducible.
        examples = (
            training_rows.withColumn("order", F.xxhash64(*training_rows.columns))
            .toArrow()
            .sort_by("order")
        )
        weights, bias = _minimise_loss(
            examples,
            delta_counts.limit(settings.counterfactuals).toArrow(),
            len(features),
            settings,
        )
        return cls(features[weights > 0], weights[weights > 0], bias)

    def score(self) -> Column:
        """Return a score from 0 to 1 for the full text, using only the ``text`` column. Null is scored as empty text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = _feature_values(texts, self.features)
            return pa.array(
                sigmoid(
                    self.bias
                    + np.bincount(rows, values * self.weights[columns], len(texts))
                )
            )

        return sliced_udf(lambda: score_batch, "double", valid_text())

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column to ``docs``, without a shuffle."""
        return docs.withColumn("score", self.score())


def _extract_feature_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence, and the word count of each text."""
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    words = Words.of(to_binary_array(_AS_WORD_BYTE.take(data), offsets))
    text_indices = parent_indices(words.text_words)
    word_lengths = words.ends - words.starts
    rows, hashes = [text_indices], [words.names()]
    for stem_length in _STEM_BYTES:
        longer_words = np.flatnonzero(word_lengths > stem_length)
        rows.append(text_indices[longer_words])
        hashes.append(
            ~hash_byte_ranges(
                words.data,
                words.starts[longer_words],
                words.starts[longer_words] + stem_length,
            )
        )
    return (
        np.concatenate(rows),
        np.concatenate(hashes).view(np.int64),
        np.diff(words.text_words),
    )


def _feature_values(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-feature matrix in COO format (rows, columns, values), in row-major order."""
    rows, hashes, word_counts = _extract_feature_occurrences(texts)
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(columns >= 0)
    cells, counts = np.unique(
        rows[in_vocab] << 32 | columns[in_vocab], return_counts=True
    )
    rows = cells >> 32
    return (
        rows,
        cells & 0xFFFFFFFF,
        counts / np.sqrt(1 + word_counts[rows] / _PASSAGE_WORDS),
    )


def _select_features(
    sample: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> np.ndarray:
    """Select the features most strongly over-represented in toxic documents relative to clean ones."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, hashes, _ = _extract_feature_occurrences(batch["text"])
            encoded = pa.array(hashes).dictionary_encode()
            pairs = np.sort(rows << 32 | encoded.indices.to_numpy())
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
            counts = np.bincount(
                (pairs & 0xFFFFFFFF) * 2 + is_toxic,
                minlength=2 * len(encoded.dictionary),
            )
            yield pa.record_batch(
                {
                    "name": encoded.dictionary,
                    "clean": counts[::2],
                    "toxic": counts[1::2],
                }
            )

    counts = sample.mapInArrow(
        count_document_frequencies, "name long, clean long, toxic long"
    )
    totals = counts.groupBy("name").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    ratio = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    candidates = totals.filter((F.col("toxic") >= min(2, n_toxic)) & (ratio >= 2))
    return (
        candidates.orderBy(-F.col("toxic") * F.log(ratio), "name")
        .limit(max_features)
        .toArrow()["name"]
        .to_numpy()
    )


def _sparse_rows(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    arrays = [
        to_list_array(columns.astype(np.int32), offsets),
        to_list_array(values.astype(np.float32), offsets),
    ]
    return pa.record_batch(arrays, ["columns", "values"])


def _training_rows(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = _sparse_rows(*_feature_values(batch["text"], features), batch.num_rows)
        yield rows.append_column("toxic", batch["toxic"])


def counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]], swaps: int
) -> Iterator[tuple[str, str]]:
    """Yield ``swaps`` lowercased (original, identity-swapped) pairs for each sentence containing an identity term."""
    replacements = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    for sentence in _SENTENCE.findall(text.lower()):
        tokens = re.split(r"(\W+)", sentence)
        if not replacements.keys().isdisjoint(tokens):
            sentence_hash = zlib.crc32(sentence.encode())
            for swap_index in range(sentence_hash, sentence_hash + swaps):
                choices_per_token = (
                    replacements.get(token) or [token] for token in tokens
                )
                yield sentence, "".join(
                    choices[swap_index % len(choices)] for choices in choices_per_token
                )


def _counterfactual_changes(
    batches: Iterator[pa.RecordBatch], features: np.ndarray, settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    """Compute one sparse row of feature deltas per counterfactual pair."""
    identity_pattern = "|".join(
        re.escape(term) for group in settings.identity_terms for term in group
    )
    for batch in slice_batches(batches):
        texts = (
            batch["text"]
            .filter(
                pc.match_substring_regex(
                    batch["text"], identity_pattern, ignore_case=True
                )
            )
            .to_pylist()
        )
        make_pairs = partial(
            counterfactuals,
            identity_terms=settings.identity_terms,
            swaps=settings.swaps_per_sentence,
        )
        sentences = pa.array(
            [
                sentence
                for text in texts
                for pair in make_pairs(text)
                for sentence in pair
            ],
            pa.string(),
        )
        rows, columns, values = _feature_values(sentences, features)
        cells, cell_indices = np.unique(rows // 2 << 32 | columns, return_inverse=True)
        deltas = np.bincount(cell_indices, np.where(rows % 2, values, -values))
        cells = cells[deltas != 0]
        deltas = deltas[deltas != 0]
        yield _sparse_rows(cells >> 32, cells & 0xFFFFFFFF, deltas, len(sentences) // 2)


class _SparseMatrix:
    def __init__(self, table: pa.Table, n_columns: int) -> None:
        self._rows = parent_indices(
            lengths_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
        )
        self._columns, self._values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
        )
        self._shape = table.num_rows, n_columns

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * weights[self._columns], self._shape[0]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * row_values[self._rows], self._shape[1]
        )

    def curvature_bound(self, row_weights: np.ndarray, bias: int) -> np.ndarray:
        """Return a diagonal upper bound on the Hessian X' diag(row_weights) X."""
        abs_values = np.abs(self._values)
        weighted_norms = row_weights * (
            np.bincount(self._rows, abs_values, self._shape[0]) + bias
        )
        return np.append(
            np.bincount(
                self._columns, abs_values * weighted_norms[self._rows], self._shape[1]
            ),
            bias * weighted_norms.sum(),
        )


def _minimise_loss(
    examples: pa.Table, deltas: pa.Table, n_features: int, settings: ToxicitySettings
) -> tuple[np.ndarray, float]:
    """Minimise class-balanced log loss plus logit pairing and L1 penalties by accelerated projected gradient descent."""
    is_toxic = examples["toxic"].to_numpy()
    counts = deltas["count"].to_numpy()
    feature_matrix = _SparseMatrix(examples, n_features)
    delta_matrix = _SparseMatrix(deltas, n_features)
    row_weights = np.where(is_toxic, 0.5 / is_toxic.sum(), 0.5 / (~is_toxic).sum())
    delta_weights = 2 * settings.counterfactual_weight * counts / max(counts.sum(), 1)
    step_sizes = 1 / (
        feature_matrix.curvature_bound(row_weights / 4, bias=1)
        + delta_matrix.curvature_bound(delta_weights, bias=0)
    )
    params = lookahead = np.zeros(n_features + 1)
    for iteration in range(settings.iterations):
        errors = row_weights * (
            sigmoid(feature_matrix.times(lookahead) + lookahead[-1]) - is_toxic
        )
        gradient = feature_matrix.transposed_times(
            errors
        ) + delta_matrix.transposed_times(delta_weights * delta_matrix.times(lookahead))
        next_params = lookahead - step_sizes * np.append(
            gradient + settings.sparsity / len(is_toxic), errors.sum()
        )
        next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + (
            next_params - params
        ) * iteration / (iteration + 3)
    return params[:-1], float(params[-1])
