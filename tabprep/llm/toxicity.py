"""Toxicity classifier chain: one logistic regression per category, with earlier probabilities as extra features.

Each model is trained on *out-of-fold* probabilities from the earlier ones. These have the same errors as predictions
on unseen documents, so the model does not learn to overweight them.

The features are binary indicators for words and punctuation marks. Spark counts them in the labelled sample and
selects those positively associated with a category; the resulting small sparse problems are then solved with NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import array, double, alias_exprs, quoted, total
from tabprep.llm.arrays import flatten_lists, list_array, lengths_to_row_indices
from tabprep.llm.corpus import (
    apply_text_udf,
    sample_texts,
    materialize_table,
    with_struct_fields,
)
from tabprep.llm.words import hash_words
from tabprep.sources.storage import working_folder

# Critical value of the G statistic for a p-value of 0.001.
_SIGNIFICANT = 10.83

# A word must be this many times more frequent in a category than outside it.
_MIN_LIFT = 2


@dataclass(frozen=True)
class ChainSettings:
    """The chain is fitted on at most ``max_examples`` labelled documents and ``max_words`` words per category.

    ``l1`` is the per-example penalty on the word weights; it keeps them at zero for the many words of a heavily
    duplicated text.
    """

    n_folds: int = 4
    max_examples: int = 20_000
    max_words: int = 4_096
    l1: float = 2e-5
    n_steps: int = 300
    seed: int = 42


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class _ModelInputs:
    """A sparse document-term matrix as COO indices (``rows``, ``words``), plus the ``earlier`` probabilities."""

    rows: np.ndarray
    words: np.ndarray
    earlier: np.ndarray

    def with_probabilities(self, probabilities: np.ndarray) -> _ModelInputs:
        return _ModelInputs(
            self.rows, self.words, np.column_stack([self.earlier, probabilities])
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """One model of the chain. ``chain_weights`` are the intercept and a weight for each earlier probability."""

    word_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, inputs: _ModelInputs) -> np.ndarray:
        word_scores = np.bincount(
            inputs.rows, self.word_weights[inputs.words], len(inputs.earlier)
        )
        return _sigmoid(word_scores + (inputs.earlier * self.chain_weights).sum(axis=1))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain with each category's classifier, F1-optimal threshold and out-of-fold F1 score."""

    words: pd.Index
    links: dict[str, CategoryClassifier]
    thresholds: dict[str, float]
    f1_scores: dict[str, float]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability for each text and category."""
        word_indices, offsets = _lookup_word_indices(self.words, texts)
        inputs = _ModelInputs(
            lengths_to_row_indices(np.diff(offsets)),
            word_indices,
            np.ones((len(texts), 1)),
        )
        for classifier in self.links.values():
            inputs = inputs.with_probabilities(classifier.predict(inputs))
        return inputs.earlier[:, 1:]

    def flags(self, probabilities: np.ndarray) -> np.ndarray:
        return probabilities > list(self.thresholds.values())


def _lookup_word_indices(
    vocabulary: pd.Index, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocabulary`` indices of each text's distinct words, and the per-text offsets."""
    hashes, offsets = hash_words(texts, punctuation=True)
    word_indices = vocabulary.get_indexer(hashes)
    stride = len(vocabulary) + 1
    flat_indices = np.unique(
        (lengths_to_row_indices(np.diff(offsets)) * stride + word_indices)[
            word_indices >= 0
        ]
    )
    return flat_indices % stride, np.searchsorted(
        flat_indices, np.arange(len(offsets)) * stride
    )


def _hash_distinct_words(texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_words(texts, punctuation=True)
    return pa.array(
        map(pd.unique, np.split(hashes, offsets[1:-1])), pa.list_(pa.int64())
    )


def _fit_category_classifier(
    inputs: _ModelInputs,
    labels: np.ndarray,
    train_mask: np.ndarray,
    word_mask: np.ndarray,
    settings: ChainSettings,
) -> CategoryClassifier:
    """Fit a logistic regression with sparse, non-negative word weights by accelerated proximal gradient descent."""
    entry_mask = train_mask[inputs.rows] & word_mask[inputs.words]
    train = _ModelInputs(
        inputs.rows[entry_mask],
        inputs.words[entry_mask],
        inputs.earlier * train_mask[:, None],
    )
    n_words = len(word_mask)
    penalty = settings.l1 * train_mask.sum()

    def transpose_dot(values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(train.words, values[train.rows], n_words),
            values @ train.earlier,
        )

    # This diagonal bounds the Hessian from above, so its inverse is a safe step size for each weight.
    step_sizes = 4 / (
        1
        + transpose_dot(
            np.bincount(train.rows, minlength=len(labels)) + train.earlier.sum(axis=1)
        )
    )
    weights = np.zeros(len(step_sizes))
    weights[n_words] = np.log(
        (labels[train_mask].sum() + 1) / ((1 - labels[train_mask]).sum() + 1)
    )
    lookahead = weights
    for step in range(settings.n_steps):
        errors = (
            CategoryClassifier(lookahead[:n_words], lookahead[n_words:]).predict(train)
            - labels
        )
        updated = lookahead - step_sizes * transpose_dot(errors)
        updated[:n_words] = np.maximum(
            updated[:n_words] - step_sizes[:n_words] * penalty, 0
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return CategoryClassifier(weights[:n_words], weights[n_words:])


def _find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_threshold: float
) -> tuple[float, float]:
    """Return the F1-optimal threshold >= ``min_threshold`` and its score. Ties go to the one closest to 0.5."""
    thresholds = np.array(sorted(range(1, 20), key=lambda step: abs(step - 10))) / 20
    thresholds = thresholds[thresholds >= min_threshold]
    is_flagged = probabilities > thresholds[:, None]
    scores = (
        2 * (is_flagged @ labels) / np.maximum(is_flagged.sum(axis=1) + labels.sum(), 1)
    )
    return float(thresholds[scores.argmax()]), float(scores.max())


def _compute_g_statistic(counts: tuple[str, str], totals: tuple[int, int]) -> str:
    """Build SQL for a word's G statistic from (negative, positive) example counts; 0 if lift is below the minimum."""
    if not all(totals):
        return "0D"
    rate = f"({total(counts)} / {sum(totals)})"
    cells = [(count, f"{n} * {rate}") for count, n in zip(counts, totals)]
    cells += [
        (f"({n} - {count})", f"{n} * (1 - {rate})") for count, n in zip(counts, totals)
    ]
    statistic = total(
        f"if({count} > 0, 2 * {count} * ln({count} / ({expected})), 0)"
        for count, expected in cells
    )
    return f"if({counts[1]} / {totals[1]} >= {_MIN_LIFT} * {counts[0]} / {totals[0]}, {statistic}, 0D)"


def _select_word_features(
    examples: DataFrame, n_categories: int, settings: ChainSettings, folder: str
) -> list[pa.Table]:
    """Select words per category. ``evidence`` holds the G statistic with each fold held out, then with all folds."""
    folds = range(settings.n_folds)
    count_exprs = {
        f"n_{category}_{fold}_{label}": f"count_if(fold = {fold} AND labels[{category}] = {label})"
        for category in range(n_categories)
        for fold in folds
        for label in (0, 1)
    }
    sizes = examples.agg(*alias_exprs(**count_exprs)).first()

    def g_statistic(category: int, held_out: int | None) -> str:
        names = [
            [f"n_{category}_{fold}_{label}" for fold in folds if fold != held_out]
            for label in (0, 1)
        ]
        return _compute_g_statistic(
            tuple(map(total, names)),
            tuple(sum(sizes[name] for name in cols) for cols in names),
        )

    words = examples.select(
        "fold",
        "labels",
        apply_text_udf(_hash_distinct_words, "array<bigint>").alias("words"),
    )
    words = (
        words.selectExpr("fold", "labels", "explode(words) AS word")
        .groupBy("word")
        .agg(*alias_exprs(**count_exprs))
    )
    scores = array(
        array(g_statistic(category, fold) for fold in [*folds, None])
        for category in range(n_categories)
    )
    words = words.selectExpr("word", f"posexplode({scores}) AS (category, evidence)")
    words = materialize_table(
        words.where(f"array_max(evidence) >= {double(_SIGNIFICANT)}"), f"{folder}/words"
    )
    category_dfs = (
        words.where(f"category = {category}") for category in range(n_categories)
    )
    return [
        df.orderBy(-F.array_max("evidence"), "word").limit(settings.max_words).toArrow()
        for df in category_dfs
    ]


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Fit the chain for ``categories`` in order. Each is a boolean or 0/1 column of ``labels``, keyed by ``doc_id``.

    A null label excludes a document from that category's fit only. If duplicate label rows conflict, the positive
    label is used. Identical texts share a fold. A category with no labels always gets probability 0.5.
    """
    labels_expr = array(f"max(int(boolean({quoted(name)})))" for name in categories)
    labelled = (
        labels.groupBy("doc_id")
        .agg(*alias_exprs(labels=labels_expr))
        .where("array_max(labels) IS NOT NULL")
    )
    sample = sample_texts(
        documents, settings.max_examples, settings.seed, among=labelled
    )
    with working_folder(documents.sparkSession, "examples") as folder:
        examples = materialize_table(
            sample.select(
                "*", *alias_exprs(fold=f"pmod(xxhash64(text), {settings.n_folds})")
            ),
            f"{folder}/rows",
        )
        feature_tables = _select_word_features(
            examples, len(categories), settings, folder
        )
        vocabulary = pd.Index(
            np.unique(
                np.concatenate([table["word"].to_numpy() for table in feature_tables])
            )
        )
        indices_col = apply_text_udf(
            lambda texts: list_array(*_lookup_word_indices(vocabulary, texts)),
            "array<bigint>",
        )
        rows = (
            examples.select("doc_id", "fold", "labels", indices_col.alias("words"))
            .toArrow()
            .sort_by("doc_id")
        )

    (word_indices, offsets), folds = (
        flatten_lists(rows["words"]),
        rows["fold"].to_numpy(),
    )
    targets = (
        flatten_lists(rows["labels"])[0]
        .astype(float)
        .reshape(len(rows), len(categories))
        .T
    )
    inputs = _ModelInputs(
        lengths_to_row_indices(np.diff(offsets)), word_indices, np.ones((len(rows), 1))
    )
    classifiers, thresholds, f1_scores = {}, {}, {}
    for name, target, selected in zip(categories, targets, feature_tables):
        word_masks = np.zeros((len(vocabulary), settings.n_folds + 1), bool)
        g_statistics = flatten_lists(selected["evidence"])[0].reshape(
            -1, settings.n_folds + 1
        )
        word_masks[vocabulary.get_indexer(selected["word"].to_numpy())] = (
            g_statistics >= _SIGNIFICANT
        )
        is_labelled = ~np.isnan(target)
        target = np.nan_to_num(target)
        out_of_fold = np.zeros(len(rows))
        for fold in range(settings.n_folds):
            classifier = _fit_category_classifier(
                inputs,
                target,
                is_labelled & (folds != fold),
                word_masks[:, fold],
                settings,
            )
            out_of_fold[folds == fold] = classifier.predict(inputs)[folds == fold]
        classifiers[name] = _fit_category_classifier(
            inputs, target, is_labelled, word_masks[:, -1], settings
        )
        # With few labels, flagging everything can score best; keep texts with no predictive words below the threshold.
        has_predictive_words = (
            np.bincount(
                inputs.rows, classifiers[name].word_weights[inputs.words], len(rows)
            )
            > 0
        )
        min_threshold = min(
            0.5, classifiers[name].predict(inputs)[~has_predictive_words].max(initial=0)
        )
        thresholds[name], f1_scores[name] = _find_best_threshold(
            out_of_fold[is_labelled], target[is_labelled], min_threshold
        )
        inputs = inputs.with_probabilities(out_of_fold)
    return ToxicityChain(vocabulary, classifiers, thresholds, f1_scores)


def score_toxicity(documents: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Score the full text, adding ``p_<category>`` (probability) and ``is_<category>`` (above threshold) columns.

    Requires no shuffle. A null or empty text is scored like a text with no predictive words.
    """
    fields = {f"p_{name}": "double" for name in chain.links} | {
        f"is_{name}": "boolean" for name in chain.links
    }

    def score(texts: pa.Array) -> pa.Array:
        probabilities = chain.predict(texts)
        return pa.StructArray.from_arrays(
            [*probabilities.T, *chain.flags(probabilities).T], list(fields)
        )

    data_type = f"struct<{', '.join(f'{quoted(name)}: {field_type}' for name, field_type in fields.items())}>"
    return with_struct_fields(documents, apply_text_udf(score, data_type))


def drop_toxic(
    documents: DataFrame, chain: ToxicityChain, rejected: Sequence[str]
) -> DataFrame:
    """Filter out documents flagged in any of the ``rejected`` categories, preserving all columns."""
    columns = [list(chain.links).index(category) for category in rejected]
    is_toxic = apply_text_udf(
        lambda texts: pa.array(
            chain.flags(chain.predict(texts))[:, columns].any(axis=1)
        ),
        "boolean",
    )
    return documents.where(~is_toxic)
