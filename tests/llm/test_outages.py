"""IDs and word positions shared between passes must stay stable when a pass is recomputed."""

import pytest

from docklens.llm.exact_dedup import exact_duplicates
from docklens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    collect_multiset,
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
)
from tests.outages import losing_shuffle_output


@pytest.mark.parametrize(
    "operator, columns",
    [
        (exact_duplicates, ["doc_id", "keep_id", "group_size", "kept"]),
        (remove_repeated_passages, ["doc_id", "n_removed", "text"]),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator, columns):
    duplicate_rows = [
        (100 + n, mutate_text(generate_text(n % 5, 600), n % 20, 3)) for n in range(60)
    ]
    docs = documents(spark, edge_case_rows() + duplicate_rows)
    expected = collect_multiset(operator(docs), *columns)
    with losing_shuffle_output(spark):
        assert collect_multiset(operator(docs), *columns) == expected
