import random

import numpy as np
import pyarrow as pa
import pytest

from cubemill.llm import queries, sketches
from cubemill.llm.batches import lengths_to_bounds
from cubemill.llm.components import EDGE_SCHEMA, connected_components
from cubemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    prose,
    read_texts,
    uncoalesced,
    with_conflicting_columns,
)


def collect_duplicate_groups(groups_df):
    rows = groups_df.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_shingle_set_sizes_match_brute_force():
    texts = [
        None,
        "",
        " \t",
        "A",
        "a B",
        "a b c",
        "a b a b a b",
        " É\x0bé x\xa0y\x1cz \r\n",
    ]
    sizes = sketches.build_shingle_sets(pa.array(texts), 3).sizes
    assert sizes.tolist() == [len(brute_force.shingles(text, 3)) for text in texts]


def test_single_element_signature_is_a_permutation_of_slot_ranks():
    signature = sketches.super_minhash(
        sketches.build_shingle_sets(pa.array(["word"]), 3)
    )[0]
    assert sorted(signature >> 32) == list(range(sketches.SIGNATURE_SLOTS))


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**64, (1000, 40), dtype=np.uint64)
    pairs = np.hstack([elements[:, :30], elements[:, 10:]])
    signatures = sketches.super_minhash(
        sketches.ShingleSets(pairs.ravel(), lengths_to_bounds([30] * 2000))
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.65 * 0.25 / sketches.SIGNATURE_SLOTS


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(1000), 1000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((9000, leaf) for leaf in range(2000, 5000)),
        (7, 7),
    ]
    with uncoalesced(spark):
        actual = connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA).repartition(8)
        ).collect()
    expected_star = [(node, 2000) for node in (*range(2001, 5000), 9000)]
    assert sorted(actual) == [(node, 0) for node in range(1, 1000)] + expected_star


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force.find_duplicate_groups(read_texts(data_dir), 3, 85)
    assert (
        collect_duplicate_groups(queries.duplicate_groups(spark, data_dir)) == expected
    )


def test_groups_match_brute_force_when_split_into_blocks(spark):
    base_text = prose(1, 150)
    edit_chain = [prose(2, 150)]
    rng = random.Random(4)
    for step in range(30):
        edit_chain.append(mutate_text(edit_chain[-1], 3, 1000 + step))
    borderline = [
        mutate_text(base_text, rng.randint(2, 4), seed) for seed in range(120)
    ]
    near_duplicates = [mutate_text(prose(3, 200), 1, seed) for seed in range(80)]
    shared_prefix = [prose(4, 80) + " " + prose(100 + n, 20) for n in range(60)]
    at_threshold = [prose(5, 19), prose(5, 22), prose(6, 18), prose(6, 21)]
    long_or_identical = [
        prose(7, 60_000),
        mutate_text(prose(7, 60_000), 500, 1),
        *[prose(8, 30)] * 50,
    ]
    corpus = [
        *edit_chain,
        *borderline,
        *near_duplicates,
        *shared_prefix,
        *at_threshold,
        *long_or_identical,
    ]
    texts = dict(zip(rng.sample(range(-50, 950), len(corpus)), corpus))
    with uncoalesced(spark):
        docs_df = documents(spark, list(texts.items()))
        actual = collect_duplicate_groups(
            find_near_duplicate_groups(docs_df, SimilarityConfig(3, 0.85), cell_seats=8)
        )
    assert actual == brute_force.find_duplicate_groups(texts, 3, 85)


EDGE_CASE_ROWS = [
    (1, "Same words"),
    (1, "Same words"),
    (2, "same  WORDS"),
    (3, None),
    (4, ""),
    (5, " "),
]
EDGE_CASE_ROWS += [
    (None, "same words"),
    (None, "same words"),
    (6, "b"),
    (6, "a"),
    (7, "b"),
]


def test_assigns_groups_to_edge_case_rows(spark):
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert to_sorted_tuples(actual) == [
        *[(1, 1, 1, True)] * 2,
        (2, 1, 1, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (3, 4, 5)],
        *[(6, 1, 6, True)] * 2,
        (7, 1, 6, False),
        *[(None, 1, None, True)] * 2,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (1, "Same words"),
        (3, None),
        (4, ""),
        (5, " "),
        (6, "a"),
        (None, "same words"),
    ]
    assert [row[:2] for row in to_sorted_tuples(deduped_df.collect())] == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
