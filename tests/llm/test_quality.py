import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabprep.limits import BROADCAST_BYTES, TASK_ROWS
from tabprep.llm.kneser_ney import NgramSettings, train_language_model
from tabprep.llm.quality import classify_quality, compute_perplexities
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import settings


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        frequencies = Counter(word for text in texts for word in self.split(text))
        self.known = {word for word, n in frequencies.items() if n >= min_count}
        self.n_unknown = len(frequencies) - len(self.known) + NgramSettings.unseen_words
        max_order_ngrams = [ngram for text in texts for ngram in self.ngrams(text)]
        self.seen = Counter(
            ngram[-n:] for ngram in max_order_ngrams for n in range(1, order + 1)
        )
        self.followers, self.discounts, counts = (
            defaultdict(dict),
            {},
            Counter(max_order_ngrams),
        )
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(counts.values())
            self.discounts[n] = (0.5, 1.0, 1.5)
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    count
                    - (count + 1) * ratio * count_freqs[count + 1] / count_freqs[count]
                    for count in (1, 2, 3)
                ]
                self.discounts[n] = (
                    estimates if min(estimates) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)
        self._contexts = {}

    @staticmethod
    def split(text):
        return re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", text or "")

    def ngrams(self, text):
        tokens = [word if word in self.known else "<unk>" for word in self.split(text)]
        padded = ["<s>"] * (self.order - 1) + tokens + ["</s>"]
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def _discounted(self, context):
        if context not in self._contexts:
            next_word_counts = self.followers[context]
            discounts = self.discounts[len(context) + 1]
            total = sum(next_word_counts.values())
            discounted_probs = {
                word: (count - discounts[min(count, 3) - 1]) / total
                for word, count in next_word_counts.items()
                if not context or self.seen[(*context, word)] >= self.min_count
            }
            self._contexts[context] = discounted_probs, 1 - sum(
                discounted_probs.values()
            )
        return self._contexts[context]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        discounted_probs, backoff = self._discounted(ngram[:-1])
        return discounted_probs.get(ngram[-1], 0) + backoff * self.probability(
            ngram[1:]
        )

    def perplexity(self, text):
        ngrams = self.ngrams(text)
        probs = [
            self.probability(ngram) / max(self.n_unknown * (ngram[-1] == "<unk>"), 1)
            for ngram in ngrams
        ]
        return math.exp(-sum(map(math.log, probs)) / len(ngrams))


PROSE = TextGenerator(n_words=400)
TRUSTED_TEXTS = [*(PROSE.text(80) + "." for _ in range(60)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(documents(spark, TRUSTED_TEXTS)),
        NgramSettings(shard_ngrams=400),
    )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, 3, 2)
    vocabulary = PROSE.vocabulary
    for context in [
        ("<s>", "<s>"),
        (vocabulary[0], vocabulary[1]),
        ("<unk>", vocabulary[300]),
    ]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.known, "<unk>", "</s>"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    "max_frequent", [0, 60, 10**6], ids=["all joined", "mixed", "all broadcast"]
)
def test_perplexities_match_reference(spark, model, max_frequent):
    texts = [
        *TRUSTED_TEXTS[:5],
        *EDGE_CASE_TEXTS,
        *(PROSE.text(50) for _ in range(20)),
        "Never seen!",
        PROSE.text(40_000),
    ]
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, 3, 2)
    scored = sorted(
        compute_perplexities(documents(spark, texts), model, max_frequent).collect()
    )
    assert [row.n_tokens for row in scored] == [
        len(reference.ngrams(text)) for text in texts
    ]
    assert [row.perplexity for row in scored] == pytest.approx(
        list(map(reference.perplexity, texts)), rel=1e-6
    )


def test_unpruned_4gram_model_matches_reference(spark):
    model = train_language_model(
        documents(spark, TRUSTED_TEXTS), NgramSettings(order=4, min_count=1)
    )
    texts = [TRUSTED_TEXTS[0], PROSE.text(200), None]
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, 4, 1)
    scored = sorted(
        compute_perplexities(documents(spark, texts), model, max_frequent=100).collect()
    )
    assert [row.perplexity for row in scored] == pytest.approx(
        list(map(reference.perplexity, texts)), rel=1e-6
    )


@pytest.mark.parametrize(
    ("broadcast_words", "limits"),
    [(0, {}), (20, {BROADCAST_BYTES.setting: "100", TASK_ROWS.setting: "3"})],
    ids=["no head", "shuffled tail"],
)
def test_words_beyond_broadcast_limit_stay_in_vocabulary(
    spark, broadcast_words, limits
):
    texts = [
        *TRUSTED_TEXTS[:5],
        *EDGE_CASE_TEXTS,
        "Never seen!",
        *[TRUSTED_TEXTS[5]] * 9,
    ]
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, 3, 2)
    with settings(spark, limits):
        model = train_language_model(
            documents(spark, TRUSTED_TEXTS),
            NgramSettings(broadcast_words=broadcast_words),
        )
        scored = sorted(
            compute_perplexities(
                documents(spark, texts), model, max_frequent=60
            ).collect()
        )
    assert (
        len(model.vocabulary.head.value)
        <= broadcast_words
        < model.vocabulary.n_known
        == len(reference.known)
    )
    assert [row.perplexity for row in scored] == pytest.approx(
        list(map(reference.perplexity, texts)), rel=1e-6
    )


def test_ngram_order_does_not_limit_vocabulary_size(spark):
    train_texts = [
        " ".join(f"w{number}" for number in range(start, start + 100))
        for start in range(0, 5000, 50)
    ]
    model = train_language_model(documents(spark, train_texts), NgramSettings(5))
    reference = ReferenceKneserNeyModel(train_texts, 5, 2)
    scored = sorted(
        compute_perplexities(
            documents(spark, train_texts), model, max_frequent=100
        ).collect()
    )
    assert model.vocabulary.n_known == len(reference.known) > 2 ** (63 // 5)
    assert [row.perplexity for row in scored] == pytest.approx(
        list(map(reference.perplexity, train_texts)), rel=1e-6
    )


def test_threshold_is_computed_per_language(spark, model):
    # The uppercase texts are synthetic low-quality documents.
    english_texts = [
        *(PROSE.text(60) for _ in range(18)),
        *("!! ".join(PROSE.words(60)).upper() for _ in range(2)),
    ]
    other_lang_docs = [
        (100 + index, TextGenerator(seed=index + 1).text(60)) for index in range(10)
    ]
    null_lang_docs = [(200, "tied"), (200, "tied"), (201, "tied"), (None, "no id")]
    docs_df = (
        documents(spark, english_texts)
        .union(documents(spark, other_lang_docs, "xx"))
        .union(documents(spark, null_lang_docs, None))
    )
    result_pdf = (
        classify_quality(with_conflicting_columns(docs_df), model, quantile=0.9)
        .toPandas()
        .set_index("doc_id")
    )
    assert sorted(result_pdf.query("lang == 'en' and not keep").index) == [18, 19]
    for _, lang_pdf in result_pdf.groupby("lang", dropna=False):
        quantile = np.quantile(lang_pdf.perplexity, 0.9, method="inverted_cdf")
        assert lang_pdf.threshold.between(quantile, quantile * math.exp(1e-4)).all()
    assert (
        sorted(result_pdf[result_pdf.lang.isna() & result_pdf.keep].index) == [200, 201]
        and len(result_pdf) == 32
    )


def test_handles_empty_inputs(spark, model):
    assert classify_quality(documents(spark, []), model).collect() == []
    [scored] = compute_perplexities(
        documents(spark, ["any text"]), train_language_model(documents(spark, []))
    ).collect()
    assert scored.perplexity == pytest.approx(2 * NgramSettings.unseen_words ** (2 / 3))
