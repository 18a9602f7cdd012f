import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from docklens.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from docklens.llm.regions import RegionJoin, place
from docklens.llm.shingles import ShingleSets, Similarity
from docklens.sources.scratch import workspace
from tests.llm.corpus import (
    collect_multiset,
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "component_size"]
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(rows, similarity: Similarity) -> set[tuple[int, int]]:
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def reference_jaccard_components(rows, similarity: Similarity) -> Counter:
    labels = list(range(len(rows)))
    for i, j in all_links(rows, similarity):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for (doc_id, text), component in zip(rows, labels):
        ids = [
            member_id
            for (member_id, _), label in zip(rows, labels)
            if label == component
        ]
        min_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        expected[doc_id, len(shingles(text, similarity.width)), min_id, len(ids)] += 1
    return expected


def make_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Build a corpus with a chain of cumulative edits, tight and loose clusters, and unrelated texts."""
    edit_chain = [generate_text(1, 120)]
    for step in range(90):
        edit_chain.append(mutate_text(edit_chain[-1], step, 1 + (step % 17 == 0) * 5))
    tight_cluster = [
        mutate_text(generate_text(2, 150), 100 + n, n % 4) for n in range(90)
    ]
    loose_cluster = [
        mutate_text(generate_text(3, 60), 200 + n // 2, 1 + n % 3) for n in range(70)
    ]
    texts = (
        edit_chain
        + tight_cluster
        + loose_cluster
        + [generate_text(10 + n, 30) for n in range(10)]
    )
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_edge_cases_and_threshold_boundary_match_reference(spark):
    words = [f"w{n}" for n in range(12)]
    boundary_rows = [
        (20, " ".join(words)),
        (21, " ".join(words[:11])),
        (22, " ".join(words[2:])),
    ]
    rows = (
        edge_case_rows()
        + boundary_rows
        + [(23, mutate_text(generate_text(1, 30_000), 1, 50)), (24, "É"), (25, "é")]
    )
    actual = collect_multiset(
        find_near_duplicates(documents(spark, rows), Similarity(3, 90)), *COLUMNS
    )
    assert actual == reference_jaccard_components(rows, Similarity(3, 90))
    assert actual[21, 9, 20, 2] == actual[22, 8, 22, 1] == 1


@pytest.mark.parametrize(
    "similarity, region_bytes",
    [(Similarity(5, 80), 4 << 20), (Similarity(3, 90), 50_000)],
)
def test_connected_components_match_reference(spark, similarity, region_bytes):
    result_df = find_near_duplicates(
        documents(spark, make_near_duplicate_corpus()), similarity, region_bytes
    )
    assert collect_multiset(result_df, *COLUMNS) == reference_jaccard_components(
        make_near_duplicate_corpus(), similarity
    )


def test_splitting_oversized_region_preserves_all_edges(spark):
    rows = make_near_duplicate_corpus()
    similarity = Similarity(3, 85)
    texts_df = spark.createDataFrame(rows, "node long, text string")
    members_df = texts_df.selectExpr("0L AS region", "node", "1L AS load")
    with workspace(spark, "test") as scratch:
        edges_df = RegionJoin(similarity, every_link=True, region_bytes=80).links(
            members_df, texts_df, scratch
        )
        assert set(collect_multiset(edges_df, "a", "b")) == all_links(rows, similarity)


@pytest.mark.parametrize("seed", range(5))
def test_similar_pairs_share_a_cell_for_random_pivots(seed):
    rows = make_near_duplicate_corpus()
    similarity = Similarity(3, 85)
    shingle_sets = ShingleSets(pa.array([text for _, text in rows]), similarity)
    pivots = np.random.default_rng(seed).choice(len(rows), 16, replace=False)
    placement = place(shingle_sets, np.arange(len(rows)), pivots)
    assert placement.cells.shape[1] > 2
    for i, j in all_links(rows, similarity):
        assert (placement.cells[i] & placement.cells[j]).any()
        assert placement.in_window[[i, j]].all() or not placement.in_core[[i, j]].any()


def test_similar_pairs_link_representatives_and_flag_copies(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text),
        (2, text.replace(" ", "\n")),
        (3, mutate_text(text, 1, 1)),
        (4, generate_text(2, 200)),
    ]
    actual = collect_multiset(
        find_similar_pairs(documents(spark, rows)), "doc_id", "other_id", "is_copy"
    )
    assert actual == Counter([(1, 2, True), (1, 3, False)])


def test_drop_near_duplicates_keeps_lowest_id_per_component_and_singletons(spark):
    text = generate_text(1, 200)
    rows = [
        (7, mutate_text(text, 1, 2)),
        (5, text),
        (5, text),
        (None, text),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(5, text), (8, None), (9, "")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
