import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabprep.llm import latent as products
from tabprep.llm.decontamination import (
    MatchSettings,
    compute_lcs_length,
    drop_contaminated,
    find_contamination,
)
from tabprep.llm.latent import (
    LatentSettings,
    fit_latent_space,
    compute_idf,
    compute_right_singular_vectors,
)
from tabprep.llm.queries import benchmark_contamination
from tabprep.llm.words import hash_words
from tabprep.operators import vectors
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import load, stage_totals

BENCHMARK_SCHEMA = "item_id bigint, text string, solution string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_lcs_length_matches_dynamic_programming(pattern, words):
    row = [0] * (len(pattern) + 1)
    for word in words:
        prev_row, row = row, [0]
        for i, pattern_word in enumerate(pattern):
            row.append(
                prev_row[i] + 1
                if pattern_word == word
                else max(row[-1], prev_row[i + 1])
            )
    assert compute_lcs_length(pattern, words) == row[-1]


def test_randomized_svd_approximates_exact_svd(spark):
    topics = [TextGenerator(seed, n_words=30) for seed in range(6)]
    texts = [topic.text(50) for topic in topics for _ in range(30)]
    latent = LatentSettings(n_terms=512, rank=6, oversampling=8, n_passes=3)
    docs_df = documents(spark, texts)
    _, _, terms = latent.passages(*hash_words(pa.array(texts)))
    counts = np.array([np.bincount(passage, minlength=512) for passage in terms])
    idf = compute_idf(docs_df, latent)
    np.testing.assert_allclose(
        idf[1:],
        np.log((len(terms) + 2) / ((counts > 0).sum(axis=0)[1:] + 1)),
        rtol=1e-6,
    )

    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    basis = compute_right_singular_vectors(
        docs_df.selectExpr("text", "1D AS weight"), idf, latent
    )
    np.testing.assert_allclose(basis.T @ basis, np.eye(6), atol=1e-4)
    assert (
        np.square(tfidf @ basis).sum()
        > 0.99 * np.square(np.linalg.svd(tfidf)[1][:6]).sum()
    )


@pytest.mark.parametrize("n_passages, width", [(0, 8), (1, 3), (6_000, 141)])
def test_sparse_matrix_products_are_exact_and_use_bounded_memory(n_passages, width):
    rng = np.random.default_rng(0)
    terms = (rng.zipf(1.1, (n_passages, 32)) - 1) % 30_000
    matrix = rng.integers(-9, 9, (30_000, width))
    expected_sums = sum(matrix[term_ids] for term_ids in terms.T)
    expected_matrix = matrix.copy()
    for term_ids in terms.T:
        np.add.at(expected_matrix, term_ids[term_ids > 0], expected_sums[term_ids > 0])
    panels = products._to_panels(matrix)
    sums = products._sum_term_rows(panels, terms)
    tracemalloc.start()
    products._scatter_add_to_terms(panels, terms, sums)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(products._from_panels(sums, width), expected_sums)
    np.testing.assert_array_equal(products._from_panels(panels, width), expected_matrix)
    assert peak_bytes < 12 << 20


def test_latent_space_is_fitted_on_all_documents(spark):
    texts = [f"shared own{number}" for number in range(1500)]
    latent = LatentSettings(rank=4)
    space = fit_latent_space(
        documents(spark, texts), documents(spark, ["shared item"]), latent
    )
    _, _, terms = latent.passages(*hash_words(pa.array(texts)))
    assert space.term_vectors[terms[terms > 0]].any(axis=1).all()


def test_svd_pass_shuffles_four_bytes_per_element_per_task(spark):
    latent = LatentSettings(n_passes=1)
    texts = [" ".join(f"w{number}" for number in range(150_000))] * 3
    docs_df = (
        documents(spark, texts)
        .selectExpr("text", "1D AS weight")
        .repartition(3)
        .checkpoint()
    )
    idf = compute_idf(docs_df, latent)
    n_tasks = docs_df.selectExpr("spark_partition_id()").distinct().count()
    with stage_totals(spark, "shuffleWriteBytes") as totals:
        compute_right_singular_vectors(docs_df, idf, latent)
    assert (
        3
        < totals["shuffleWriteBytes"]
        / (n_tasks * latent.n_terms * (latent.rank + latent.oversampling))
        < 4.2
    )


@pytest.mark.parametrize("fan_in", [2, vectors.FAN_IN])
def test_float32_vectors_are_summed_in_float64(spark, monkeypatch, fan_in):
    def sum_partition(batches):
        keys = [key for batch in batches for key in batch["id"].to_pylist()]
        return sum(np.array([1 if key else 2**30, 0.1], np.float32) for key in keys)

    monkeypatch.setattr(vectors, "FAN_IN", fan_in)
    df = spark.range(5, numPartitions=7)
    assert vectors.sum_over_tasks(df, 7, sum_partition, 2, np.float32).tolist() == [
        2**30 + 4,
        5 * float(np.float32(0.1)),
    ]
    assert vectors.sum_over_tasks(
        df.filter("id < 0"), 7, sum_partition, 2, np.float32
    ).tolist() == [0, 0]


@pytest.mark.parametrize("n_cores", [1, 6, 10_000])
@pytest.mark.parametrize("n_bytes", [0, 10**6, 2 * 10**8, 10**10, 10**13])
def test_task_count_scales_with_input_and_bounds_shuffle_size(n_bytes, n_cores):
    latent = LatentSettings()
    n_tasks = products._choose_task_count(n_bytes, n_cores, latent)
    basis_bytes = 4 * latent.n_terms * (latent.rank + latent.oversampling)
    assert n_bytes / n_tasks <= 256 << 20
    assert n_tasks == 1 or n_tasks * basis_bytes <= n_bytes / 4


def test_small_corpus_does_not_shuffle_one_basis_per_core(spark):
    texts = [" ".join(f"w{number}" for number in range(50_000))] * 8
    with stage_totals(spark, "shuffleWriteBytes") as totals:
        space = fit_latent_space(
            documents(spark, texts),
            documents(spark, ["w1 w2"]),
            LatentSettings(n_passes=1),
        )
    assert totals["shuffleWriteBytes"] < 1.5 * space.term_vectors.nbytes


def reworded(words, generator, edit_rate):
    """Substitute, delete or insert a word at a given fraction of positions."""
    edit_positions = set(
        generator.random.sample(range(len(words)), int(edit_rate * len(words)))
    )
    edit_options = (
        [generator.words(1), [], [word, *generator.words(1)]] for word in words
    )
    chunks = (
        generator.random.choice(edits) if i in edit_positions else [words[i]]
        for i, edits in enumerate(edit_options)
    )
    return " ".join(word for chunk in chunks for word in chunk)


def test_finds_copies_and_paraphrases_when_item_count_exceeds_rank(spark):
    generator = TextGenerator(n_words=20_000)
    items = [generator.words(generator.random.randint(12, 60)) for _ in range(300)]
    leaked_texts = [
        reworded(words, generator, 0.25 * (index % 2)).upper()
        for index, words in enumerate(items)
    ]
    texts = [
        f"{generator.text(generator.random.randint(0, 90))} {text}, {generator.text(40)}"
        for text in leaked_texts
    ]
    shuffled = [
        " ".join(generator.random.sample(words, len(words)))
        for words in items
        if len(words) > 30
    ]
    docs_df = documents(
        spark, [*texts, *shuffled, *(generator.text(300) for _ in range(300))]
    )
    benchmark_df = spark.createDataFrame(
        [(index, " ".join(words), None) for index, words in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    matches = find_contamination(
        docs_df, benchmark_df, MatchSettings(block_bytes=30_000)
    ).collect()
    assert all(row.doc_id == row.item_id for row in matches)
    assert {row.doc_id for row in matches if row.overlap == 1} >= set(range(0, 300, 2))
    assert sum(row.doc_id % 2 for row in matches) >= 0.95 * 150


def test_cosine_search_has_high_recall_against_brute_force(spark, record_property):
    generator = TextGenerator(seed=3, n_words=20_000)
    items = [generator.words(generator.random.randint(12, 40)) for _ in range(200)]
    leaked_texts = (
        reworded(words, generator, generator.random.uniform(0.1, 0.6))
        for words in items
    )
    docs_df = documents(
        spark,
        [f"{generator.text(20)} {text} {generator.text(20)}" for text in leaked_texts],
    )
    benchmark_df = spark.createDataFrame(
        [(index, " ".join(words), None) for index, words in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    matches, brute_force_matches = (
        {
            row[:2]
            for row in find_contamination(
                docs_df, benchmark_df, match_settings
            ).collect()
        }
        for match_settings in (MatchSettings(), MatchSettings(min_cosine=-np.inf))
    )
    record_property("recall", (len(matches), len(brute_force_matches)))
    assert (
        matches <= brute_force_matches
        and len(matches) >= 0.95 * len(brute_force_matches) > 100
    )


def test_recall_stays_high_for_short_items_in_larger_corpus(spark, record_property):
    generator = TextGenerator(seed=4, n_words=20_000)
    items = [
        generator.words(generator.random.randint(6, 10 if index % 2 else 30))
        for index in range(300)
    ]
    contaminated_texts = [
        f"{generator.text(12)} {reworded(words, generator, 0.25)} {generator.text(12)}"
        for words in items
    ]
    docs_df = documents(
        spark, [*contaminated_texts, *(generator.text(32) for _ in range(2700))]
    )
    benchmark_df = spark.createDataFrame(
        [(index, " ".join(words), None) for index, words in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    matches, brute_force_matches = (
        {
            row[:2]
            for row in find_contamination(
                docs_df, benchmark_df, match_settings
            ).collect()
        }
        for match_settings in (MatchSettings(), MatchSettings(min_cosine=-np.inf))
    )
    record_property("recall", (len(matches), len(brute_force_matches)))
    assert (
        matches <= brute_force_matches
        and len(matches) >= 0.95 * len(brute_force_matches) > 200
    )


def test_low_overlap_paraphrase_matches_only_with_answer(spark):
    question = TextGenerator().vocabulary[100:130]
    filler = TextGenerator(seed=1)
    paraphrase = " ".join(
        "reworded" if i % 5 < 2 else word for i, word in enumerate(question)
    )
    texts = [
        f"{paraphrase} {filler.text(20)} Forty-two.",
        f"{paraphrase} forty-three",
        "forty two",
        " ".join(question),
    ]
    benchmark_df = spark.createDataFrame(
        [(7, " ".join(question), "forty two")], BENCHMARK_SCHEMA
    )
    latent = LatentSettings(max_fit_documents=None)
    docs_df = documents(spark, [*texts, *(filler.text(200) for _ in range(30))])
    matches = find_contamination(
        docs_df, benchmark_df, latent=latent, answer="solution"
    ).collect()
    assert sorted((row.doc_id, row.overlap, row.has_answer) for row in matches) == [
        (0, 0.6, True),
        (3, 1.0, False),
    ]


def test_drop_contaminated_handles_edge_cases_long_texts_and_excerpts(spark):
    generator = TextGenerator()
    item = generator.text(25)
    long_item = generator.words(600)
    items = [
        (1, item),
        (1, item),
        (None, " ".join(long_item)),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )
    contaminated_docs = [
        (50, f"{generator.text(200_000)} {item}"),
        (51, item),
        (51, item),
        (52, " ".join(long_item[300:380])),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *contaminated_docs])
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == list(
        range(len(EDGE_CASE_TEXTS))
    )


@pytest.mark.parametrize("min_cosine", [MatchSettings.min_cosine, np.inf])
def test_finds_verbatim_excerpts_regardless_of_overlap_and_cosine(spark, min_cosine):
    words = [f"w{number}" for number in range(700)]
    filler = TextGenerator()
    item = words[:59]
    long_item = words[59:659]
    short_item = words[659:666]
    items = [
        (index, " ".join(item_words), None)
        for index, item_words in enumerate([item, long_item, short_item, item])
    ]
    excerpts = [
        item[:41],
        item[:30],
        item[-13:],
        long_item[300:344],
        long_item[111:124],
        short_item,
        item[20:32],
    ]
    texts = [
        f"{filler.text(50)} {' '.join(excerpt)} {filler.text(50)}"
        for excerpt in excerpts
    ]
    halves = [" ".join(item[:7]), " ".join(item[7:14])]
    docs_df = (
        documents(spark, [*texts, *halves]).coalesce(1).sortWithinPartitions("doc_id")
    )
    matches_df = find_contamination(
        docs_df,
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        MatchSettings(min_cosine=min_cosine),
    )
    overlaps = {(row.doc_id, row.item_id): row.overlap for row in matches_df.collect()}
    assert sorted(overlaps) == [
        (0, 0),
        (0, 3),
        (1, 0),
        (1, 3),
        (2, 0),
        (2, 3),
        (3, 1),
        (4, 1),
        (5, 2),
    ]
    assert (overlaps[0, 0], overlaps[3, 1], overlaps[5, 2]) == (41 / 59, 44 / 64, 1)


def test_handles_empty_inputs(spark):
    benchmark_df = spark.createDataFrame(
        [(1, TextGenerator().text(20), None)], BENCHMARK_SCHEMA
    )
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), benchmark_df.limit(0)
    ).count() == len(EDGE_CASE_TEXTS)


def test_benchmark_contamination_matches_substring_search(spark, tables):
    items = load(tables, "benchmark").to_pylist()
    expected = {
        row["doc_id"]: sorted(
            item["item_id"] for item in items if item["text"] in row["text"]
        )
        for row in load(tables, "documents").to_pylist()
    }
    actual = benchmark_contamination(spark, tables).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == bool(row.item_ids) for row in actual)
