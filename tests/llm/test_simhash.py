import random
import re
from itertools import combinations

import pytest
import xxhash

from tabprep.limits import TASK_ROWS
from tabprep.llm.components import EDGE_SCHEMA, find_component_roots
from tabprep.llm.queries import simhash_groups
from tabprep.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load, settings


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_duplicate_groups(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_simhash_groups_query_matches_brute_force(spark, tables):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in load(tables, "documents").to_pylist()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_duplicate_groups(fingerprints).items()
    ]
    assert_same_rows(simhash_groups(spark, tables).collect(), expected)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", TextGenerator().text(100_000)]
    actual = sorted(compute_fingerprints(documents(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in actual] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(4, 1024), (4, 3), (0, 1024), (5, 1024)]
)
def test_groups_by_hamming_distance_regardless_of_bit_positions(
    spark, max_distance, tile_size
):
    rng, values = random.Random(max_distance), [0, 2**64 - 1, 2**63, 2**31]
    for _ in range(500):
        base = rng.getrandbits(64)
        values += [
            base,
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.randint(0, 1))
            ),
        ]
    values += [
        values[-1]
        ^ sum(1 << bit for bit in rng.sample(range(30, 64), rng.randint(0, 7)))
        for _ in range(80)
    ]
    fingerprints = dict(zip(rng.sample(range(-500, 5000), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    df = spark.createDataFrame(signed_rows, "doc_id bigint, fingerprint bigint")
    grouped = group_fingerprints(df, max_distance, tile_size).collect()
    assert {
        row.doc_id: row.component_id for row in grouped
    } == reference_duplicate_groups(fingerprints, max_distance)


def test_connected_components_of_path_and_star_graphs_spanning_tasks(spark):
    nodes = random.Random(0).sample(range(1000), 150)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[101:]),
        (nodes[0], nodes[0]),
    ]
    random.Random(1).shuffle(edges)
    with settings(spark, {TASK_ROWS.setting: "20"}):
        roots = find_component_roots(
            spark.createDataFrame(edges, EDGE_SCHEMA)
        ).collect()
    assert_same_rows(
        roots,
        [
            (node, root)
            for node, root in reference_connected_components(nodes, edges).items()
            if node != root
        ],
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text_gen = TextGenerator()
    text = text_gen.text(3000)
    other = text_gen.text(3000)
    texts = [
        (5, text),
        (3, text.upper().replace("É", "é")),
        (9, text + " more"),
        (4, other),
        (4, other),
    ]
    df = with_conflicting_columns(
        documents(spark, [*texts, (7, None), (6, ""), (None, text)])
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint").collect(),
        [(key, "theirs") for key in (3, 4, 6, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
