"""Latent semantic analysis of passages: hashed TF-IDF vectors reduced with a distributed randomized SVD.

A passage is a row of ``passage_words`` term ids. Short passages are padded with term 0, which has zero weight.
Term frequencies are binary, so a repeated word cannot dominate a passage.
TF-IDF vectors are never materialized: multiplying one by a matrix amounts to summing the matrix rows for its terms.
To do this, matrices are split into *panels* of a few columns, each small enough to fit in the CPU cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    find_run_offsets,
    slice_by_text_bytes,
)
from tabprep.llm.corpus import (
    sample_texts,
    eager_shuffle_cleanup,
    materialize_table,
    count_text_bytes,
)
from tabprep.llm.words import hash_words
from tabprep.operators.vectors import sum_over_tasks
from tabprep.sources.storage import working_folder

_BATCH_BYTES = 1 << 20
_PANEL_COLUMNS = 8
_ROWS_PER_BATCH = 1 << 14
_TASK_BYTES = 256 << 20

# Each task sends a full basis per pass, which only pays off if it processes this many times that size in text.
_TEXT_TO_BASIS_RATIO = 4


@dataclass(frozen=True)
class LatentSettings:
    """Settings for passage splitting and the SVD. Passages overlap by half, and IDF is computed over all documents.

    The SVD is fitted on both query and corpus passages, with the corpus getting ``corpus_weight`` times the total
    weight of the queries. If ``max_fit_documents`` is set, the fit uses a random sample of that many documents.
    """

    passage_words: int = 32
    n_terms: int = 1 << 15
    rank: int = 128
    oversampling: int = 16
    n_passes: int = 2
    max_fit_documents: int | None = None
    corpus_weight: float = 0.5
    seed: int = 42

    def passages(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split tokenized texts into passages and return each one's text index, start offset and distinct terms."""
        n_words = np.diff(offsets)
        stride = self.passage_words // 2
        last_start = np.maximum(n_words - self.passage_words, 0)
        n_passages = np.where(n_words > 0, -(-last_start // stride) + 1, 0)
        text_idx = lengths_to_row_indices(n_passages)
        starts = offsets[text_idx] + np.minimum(
            ranges(0, n_passages) * stride, last_start[text_idx]
        )
        term_ids = np.pad(
            (hashes % (self.n_terms - 1) + 1).astype(np.int32), (0, self.passage_words)
        )
        terms = np.lib.stride_tricks.sliding_window_view(term_ids, self.passage_words)[
            starts
        ]
        terms *= np.arange(self.passage_words) < n_words[text_idx, None]
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return text_idx, starts, terms

    def terms_in(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and terms of all passages in a batch, one chunk at a time."""
        for chunk in slice_by_text_bytes(batch["text"], _BATCH_BYTES):
            text_idx, _, terms = self.passages(*hash_words(batch["text"][chunk]))
            yield chunk.start + text_idx, terms


def _compute_passage_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(idf).take(terms).sum(axis=1))


def _to_panels(matrix: np.ndarray) -> np.ndarray:
    padded = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % _PANEL_COLUMNS)))
    return (
        padded.reshape(len(matrix), -1, _PANEL_COLUMNS)
        .swapaxes(0, 1)
        .astype(np.float32, order="C")
    )


def _from_panels(panels: np.ndarray, width: int) -> np.ndarray:
    return panels.swapaxes(0, 1).reshape(-1, len(panels) * _PANEL_COLUMNS)[:, :width]


def _batch_groups(groups: np.ndarray) -> list[np.ndarray]:
    """Split equal-sized groups of row indices into batches with one group per column."""
    step = max(1, _ROWS_PER_BATCH // groups.shape[1])
    return [
        groups[start : start + step].T.astype(np.intp, order="C")
        for start in range(0, len(groups), step)
    ]


def _sum_groups(panel: np.ndarray, batches: list[np.ndarray], out: np.ndarray) -> None:
    """Sum the panel rows of each group and write the results to the leading rows of ``out``."""
    ones = np.ones(max(map(len, batches), default=0), np.float32)
    remaining = out.reshape(-1)
    for groups in batches:
        rows = panel.take(groups, axis=0, mode="clip").reshape(len(groups), -1)
        np.dot(ones[: len(rows)], rows, out=remaining[: rows.shape[1]])
        remaining = remaining[rows.shape[1] :]


def _sum_term_rows(panels: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the matrix rows for each passage's terms. The matrix and the result both use the panel layout."""
    sums = np.empty((len(panels), len(terms), _PANEL_COLUMNS), np.float32)
    batches = _batch_groups(terms)
    for panel, panel_sums in zip(panels, sums):
        _sum_groups(panel, batches, panel_sums)
    return sums


def _scatter_add_to_terms(
    panels: np.ndarray, terms: np.ndarray, updates: np.ndarray
) -> None:
    """Add each passage's row of ``updates`` to the matrix rows for its terms, in place. Both use the panel layout.

    Each term's posting list is padded to one of a few bucket sizes with the index of an all-zero row, so that
    each bucket can be summed with vectorized operations.
    """
    flat_terms = terms.ravel().astype(np.min_scalar_type(panels.shape[1]))
    counts = np.bincount(flat_terms, minlength=1)
    active_terms = 1 + np.flatnonzero(counts[1:])
    postings = np.argsort(flat_terms, kind="stable")[counts[0] :] // terms.shape[1]
    granularity = 1 << np.maximum(np.frexp(counts[active_terms])[1] - 3, 0)
    sizes = -(-counts[active_terms] // granularity) * granularity
    sort_idx = np.argsort(sizes)
    term_to_slot = np.full(panels.shape[1], len(active_terms))
    term_to_slot[active_terms[sort_idx]], sizes = (
        np.arange(len(active_terms)),
        sizes[sort_idx],
    )
    offsets = lengths_to_offsets(sizes)
    padded_postings = np.full(sizes.sum(), len(terms))
    batches = []
    padded_postings[
        ranges(offsets[term_to_slot[active_terms]], counts[active_terms])
    ] = postings
    for start, stop in pairwise(find_run_offsets(sizes)):
        batches += _batch_groups(
            padded_postings[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        )
    padded_update, sums = (
        np.zeros((len(arr) + 1, _PANEL_COLUMNS), np.float32)
        for arr in (terms, active_terms)
    )
    for panel, update in zip(panels, updates):
        padded_update[:-1] = update
        _sum_groups(padded_update, batches, sums)
        panel += sums.take(term_to_slot, axis=0, mode="clip")


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent semantic space.

    ``term_vectors`` holds the leading right singular vectors, one row per term, premultiplied by ``idf``.
    """

    settings: LatentSettings
    idf: np.ndarray
    term_vectors: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalized TF-IDF vectors into the latent space."""
        sums = _from_panels(
            _sum_term_rows(self._slabs, terms), self.term_vectors.shape[1]
        )
        return sums / _compute_passage_norms(terms, self.idf)[:, None]

    @cached_property
    def _slabs(self) -> np.ndarray:
        return _to_panels(self.term_vectors)


def compute_idf(texts: DataFrame, settings: LatentSettings) -> np.ndarray:
    """Compute each term's IDF from the number of passages in ``texts`` that contain it."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        frequencies = np.zeros(settings.n_terms)
        for _, terms in chain.from_iterable(map(settings.terms_in, batches)):
            frequencies[1:] += np.bincount(terms.ravel(), minlength=settings.n_terms)[
                1:
            ]
            frequencies[0] += len(terms)
        return frequencies

    texts = texts.select("text")
    frequencies = sum_over_tasks(
        texts, texts.rdd.getNumPartitions(), count_terms, settings.n_terms
    )
    return np.append(0, np.log((frequencies[0] + 2) / (frequencies[1:] + 1))).astype(
        np.float32
    )


def _compute_left_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    """Compute the left singular vectors of a tall matrix from its small Gram matrix.

    Directions that contain only rounding noise are set to zero.
    """
    gram = sum(block.T.astype(float) @ block for block in np.array_split(matrix, 16))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    scales = np.where(
        eigenvalues > 1e-10 * eigenvalues[-1], np.maximum(eigenvalues, 1e-30) ** -0.5, 0
    )
    return matrix @ (eigenvectors * scales)[:, ::-1].astype(np.float32)


def compute_right_singular_vectors(
    texts: DataFrame, idf: np.ndarray, settings: LatentSettings
) -> np.ndarray:
    """Compute the leading right singular vectors of the passage-term matrix A.

    Each row of A is a passage's L2-normalized TF-IDF vector, weighted according to its text's ``weight``.
    Uses randomized subspace iteration (Halko, Martinsson and Tropp): a Gaussian basis is multiplied by A'A and
    reorthonormalized once per pass. Products are computed on the executors, which send only the terms-by-rank basis.
    """
    texts = texts.select("text", "weight")
    n_tasks = texts.rdd.getNumPartitions()
    width = settings.rank + settings.oversampling
    basis = np.random.default_rng(settings.seed).standard_normal(
        (settings.n_terms, width), np.float32
    )

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        weighted_basis = _to_panels(basis * idf[:, None])
        basis_bc = texts.sparkSession.sparkContext.broadcast(weighted_basis)

        def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            product = np.zeros_like(basis_bc.value)
            for batch in batches:
                for row_idx, terms in settings.terms_in(batch):
                    scales = batch["weight"].to_numpy()[row_idx] / np.square(
                        _compute_passage_norms(terms, idf)
                    )
                    projections = _sum_term_rows(basis_bc.value, terms)
                    projections *= np.repeat(
                        scales.astype(np.float32)[:, None], _PANEL_COLUMNS, axis=1
                    )
                    _scatter_add_to_terms(product, terms, projections)
            return product

        with eager_shuffle_cleanup(texts.sparkSession):
            product = sum_over_tasks(
                texts, n_tasks, multiply_partition, weighted_basis.size, np.float32
            ).astype(np.float32)
        basis_bc.destroy()
        return _from_panels(product.reshape(weighted_basis.shape), width) * idf[:, None]

    for _ in range(settings.n_passes):
        basis = _compute_left_singular_vectors(multiply_by_gram(basis))
    return basis[:, : settings.rank]


def _choose_task_count(n_bytes: int, n_cores: int, settings: LatentSettings) -> int:
    """Return the task count per pass: enough to keep tasks short, and one per core if the input size justifies it."""
    basis_bytes = (
        settings.n_terms
        * (settings.rank + settings.oversampling)
        * np.float32().itemsize
    )
    return max(
        1 + n_bytes // _TASK_BYTES,
        min(n_cores, n_bytes // (_TEXT_TO_BASIS_RATIO * basis_bytes)),
    )


def fit_latent_space(
    documents: DataFrame, queries: DataFrame, settings: LatentSettings
) -> LatentSpace:
    """Fit a latent space for matching the ``text`` of ``queries`` against the passages of ``documents``."""
    corpus, queries = (
        df.select(F.col("text").cast("string")) for df in (documents, queries)
    )
    idf = compute_idf(corpus.unionByName(queries), settings)
    with working_folder(documents.sparkSession, "passages") as work_dir:
        if settings.max_fit_documents is not None:
            sample_df = sample_texts(
                documents, settings.max_fit_documents, settings.seed
            ).select("text")
            corpus = materialize_table(sample_df, f"{work_dir}/sample").coalesce(
                1 + settings.max_fit_documents // 250
            )
        corpus_bytes = count_text_bytes(corpus)
        query_bytes = count_text_bytes(queries)
        n_tasks = _choose_task_count(
            corpus_bytes,
            documents.sparkSession.sparkContext.defaultParallelism,
            settings,
        )
        corpus, queries = corpus.coalesce(n_tasks), queries.coalesce(
            1 + query_bytes // _TASK_BYTES
        )
        weight = settings.corpus_weight * query_bytes / max(corpus_bytes, 1)
        train_df = queries.withColumn("weight", F.lit(1.0)).unionByName(
            corpus.withColumn("weight", F.lit(weight))
        )
        return LatentSpace(
            settings,
            idf,
            compute_right_singular_vectors(train_df, idf, settings) * idf[:, None],
        )
