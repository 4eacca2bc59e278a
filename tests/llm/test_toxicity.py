import numpy as np
import pytest

from tabprep.llm import toxicity
from tabprep.llm.queries import toxicity_scores
from tabprep.llm.toxicity import ChainSettings, drop_toxic, fit_chain, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import load

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat boolean, toxic int"

# Synthetic placeholders for abusive words.
INSULTS, THREATS = (
    [f"{stem}{index}" for index in range(12)] for stem in ("grump", "zap")
)


def make_labelled_corpus(n_docs, text_gen):
    for doc_id in range(n_docs):
        insult = text_gen.random.random() < 0.15
        threat = text_gen.random.random() < 0.1
        words = (
            text_gen.words(60)
            + text_gen.random.sample(INSULTS, 2 * insult)
            + text_gen.random.sample(THREATS, 2 * threat)
        )
        yield " ".join(text_gen.random.sample(words, len(words))), (
            doc_id,
            int(insult),
            threat,
            int(insult or threat),
        )


@pytest.fixture(scope="module")
def corpus():
    return list(zip(*make_labelled_corpus(1600, TextGenerator())))


@pytest.fixture(scope="module")
def chain(spark, corpus):
    """Fit a chain on the first 1,000 documents. Only 80 have a ``toxic`` label, too few to learn all its terms."""
    texts, labels = corpus
    train_labels = [
        (*row[:3], row[3] if row[0] < 80 else None) for row in labels[:1000]
    ]
    edge_cases = [
        (None, 1, True, 1),
        (5000, 1, True, 1),
        (1599, None, None, None),
        train_labels[0],
    ]
    df = with_conflicting_columns(documents(spark, texts))
    train_labels = spark.createDataFrame([*train_labels, *edge_cases], LABELS_SCHEMA)
    return fit_chain(df, with_conflicting_columns(train_labels), CATEGORIES)


def test_held_out_documents_are_classified_in_every_category(spark, corpus, chain):
    texts, labels = corpus
    scores_pdf = (
        score_toxicity(documents(spark, texts), chain)
        .where("doc_id >= 1000")
        .toPandas()
        .sort_values("doc_id")
    )
    for category, y_true in zip(CATEGORIES, np.array(labels[1000:], bool).T[1:]):
        y_pred = scores_pdf[f"is_{category}"].to_numpy()
        assert y_pred[y_true].mean() > 0.95 and y_pred[~y_true].mean() < 0.02


def test_last_model_uses_upstream_probabilities(chain):
    assert [len(link.chain_weights) for link in chain.links.values()] == [1, 2, 3]
    assert chain.links["toxic"].chain_weights[1:].min() > 2


def test_downstream_models_train_only_on_out_of_fold_probabilities(spark, monkeypatch):
    """With every word allowed as a feature, random labels can be memorized but not predicted out of fold."""
    monkeypatch.setattr(toxicity, "_SIGNIFICANT", 0.1)
    text_gen = TextGenerator()
    texts = [text_gen.text(80) for _ in range(200)]
    noise = [text_gen.random.randint(0, 1) for _ in range(200)]
    labels_df = spark.createDataFrame(
        [(*row, row[1]) for row in enumerate(noise)],
        "doc_id bigint, first int, again int",
    )
    chain = fit_chain(documents(spark, texts), labels_df, ["first", "again"])
    scores_pdf = (
        score_toxicity(documents(spark, texts), chain).toPandas().sort_values("doc_id")
    )
    assert ((scores_pdf.p_first > 0.5) == noise).mean() > 0.95
    assert chain.links["again"].chain_weights[1] < 0.5


def test_scores_and_filters_edge_case_and_long_texts(spark, chain):
    long_text = " ".join(TextGenerator().vocabulary[:20]) * 20_000
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        (98, f"{long_text} GRUMP1, grump3!"),
        (99, "grump2 grump3"),
        (99, "grump2 grump3"),
    ]
    df = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "'theirs' AS p_toxic"
    )
    assert score_toxicity(df, chain).where(
        "p_toxic BETWEEN 0 AND 1 AND `a.b` = 'theirs'"
    ).count() == len(texts)
    filtered_df = drop_toxic(df, chain, ["toxic"])
    assert filtered_df.columns == df.columns
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == list(
        range(len(EDGE_CASE_TEXTS) + 1)
    )


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a", "b"], []), (["a", None], [(0, 0), (1, 0)])]
)
def test_keeps_all_documents_when_trained_without_positive_labels(spark, texts, labels):
    df = documents(spark, texts)
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    chain = fit_chain(df, labels_df, ["toxic"], ChainSettings(n_folds=2))
    assert drop_toxic(df, chain, ["toxic"]).count() == len(texts)


def test_toxicity_scores_query_agrees_with_labels(spark, tables):
    scores_pdf = toxicity_scores(spark, tables).toPandas().set_index("doc_id")
    labels_pdf = load(tables, "labels").to_pandas().set_index("doc_id")
    assert (
        len(scores_pdf) == len(load(tables, "documents"))
        and (scores_pdf.toxic[labels_pdf.index] == labels_pdf.toxic).mean() > 0.95
    )
