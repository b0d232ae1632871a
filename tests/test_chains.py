import random

import pytest
from pyspark.sql.functions import expr

from cubemill.operators.chains import traverse_page_chains
from cubemill.scope import Scope
from cubemill.sources.landed import LandedResponseReader
from tests.builders import (
    MAY,
    cell,
    frame,
    make_page_body,
    response,
    responses,
    make_status_body,
    values,
)

PAGES_SCHEMA = (
    "dataset_id bigint, run_at timestamp, start_position bigint, next_position bigint, "
    "cell_count int"
)


def generate_random_page_links(rng):
    """Generate links with orphan pages that point into the chain, long jumps, gaps and early ends."""
    positions = sorted({1, *rng.sample(range(2, 400), 60)})
    links = {}
    for i, position in enumerate(positions):
        candidates = positions[i + 1 : i + rng.choice([2, 2, 3, 9])]
        next_position = (
            rng.choice(candidates) if candidates and rng.random() > 0.01 else None
        )
        if rng.random() > 0.02:
            links[position] = (next_position, rng.randrange(5))
    return links


@pytest.mark.parametrize("block_pages", [5, 30, 1000])
def test_matches_sequential_traversal_for_any_block_size(spark, block_pages):
    rng = random.Random(7)
    runs = {dataset: generate_random_page_links(rng) for dataset in range(40)}
    expected = []
    for dataset, links in runs.items():
        position, cells_before = 1, 0
        while position in links:
            expected.append((dataset, position, cells_before))
            position, cells_before = (
                links[position][0],
                cells_before + links[position][1],
            )

    pages = [
        (dataset, MAY, start, *link)
        for dataset in runs
        for start, link in runs[dataset].items()
    ]
    chain = traverse_page_chains(frame(spark, PAGES_SCHEMA, pages), block_pages)
    assert values(chain, "dataset_id", "start_position", "cells_before") == expected


def test_traverses_200_000_pages_with_alternating_orphans(spark):
    pages = spark.range(1, 200_001).selectExpr(
        "1L AS dataset_id",
        "TIMESTAMP '2026-05-01' AS run_at",
        "id AS start_position",
        "id + 2 AS next_position",
        "1 AS cell_count",
    )
    offset_matches = expr("start_position = 2 * cells_before + 1")
    assert traverse_page_chains(pages).groupBy(offset_matches).count().collect() == [
        (True, 100_000)
    ]


def test_empty_cursor_ends_chain(spark):
    cursors = [None, 0, "", False, "0", [], "next"]
    landed = [
        response(make_page_body([cell("a")], key), dataset_id=n)
        for n, key in enumerate(cursors)
    ]
    states = values(
        LandedResponseReader(responses(spark, *landed)).chains(),
        "dataset_id",
        "chain_state",
    )
    assert [state for _, state in states] == ["complete"] * 6 + ["bad_cursor"]


@pytest.fixture(scope="module")
def service(spark):
    def make_page(dataset, position, body):
        return response(body, dataset_id=dataset, start_position=position)

    landed = [
        make_page(1, 1, make_page_body([cell("a"), cell("b", tab="2")], next_key=3)),
        make_page(1, 2, make_page_body([cell("stray")], next_key=3)),
        make_page(1, 3, make_page_body(cell("c"), next_key=0)),
        make_page(2, 1, make_page_body([cell("a")], next_key=2)),
        make_page(3, 1, make_page_body([cell("a")], next_key=2)),
        make_page(3, 2, make_page_body([cell("b")], next_key=2)),
        make_page(4, 1, make_page_body(None, next_key=2)),
        make_page(4, 2, make_page_body([cell("b")])),
        make_page(5, 1, make_status_body(1)),
        make_page(6, 1, make_status_body(100)),
    ]
    return LandedResponseReader(responses(spark, *landed, *landed))


def test_reports_each_pagination_end_state(service):
    chains = service.chains().drop("run_at")
    assert values(chains, *chains.columns) == [
        (1, "complete", 3, 2, 3, 1),
        (2, "missing_page", 2, 1, 1, 0),
        (3, "bad_cursor", 2, 2, 2, 0),
        (4, "no_values", 1, 1, 0, 1),
        (5, "complete", 1, 1, 0, 0),
        (6, "missing_page", 1, 0, 0, 0),
    ]


def test_reads_only_complete_runs_and_reports_failed_runs(service):
    assert values(service.read(), "cell_no", "value_raw") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert values(service.failed_runs(), "dataset_id") == [2, 3, 4, 6]


def test_read_filters_by_scope_codes(service):
    assert values(service.read(Scope(measures=["1"], areas=["00000"])), "cell_no") == [
        1,
        3,
    ]
