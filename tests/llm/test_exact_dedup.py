import hashlib
import re
from collections import Counter, defaultdict

import pytest

from docklens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import collect_multiset, documents, edge_case_rows, generate_text

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def reference_exact_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), not rank, digest)
            for rank, member_id in enumerate(ids)
        )
    return expected


def test_edge_case_groups_match_reference(spark):
    result_df = exact_duplicates(documents(spark, edge_case_rows()))
    assert collect_multiset(result_df, *COLUMNS) == reference_exact_dedup(
        edge_case_rows()
    )


@pytest.mark.parametrize("block_bytes", [1, 4])
def test_distinguishes_prefixes_and_reordered_blocks(spark, block_bytes):
    texts = ["a" * size for size in range(14)] + [
        "abcdefgh",
        "efghabcd",
        "abcdefghabcd",
        "é  é",
    ]
    rows = list(enumerate(texts + texts[::2] + ["é\té"] + ["abcdefgh"] * 150))
    result_df = exact_duplicates(documents(spark, rows), block_bytes)
    assert collect_multiset(result_df, *COLUMNS) == reference_exact_dedup(rows)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (3, generate_text(1, 9)),
        (2, generate_text(1, 9)),
        (2, generate_text(1, 9)),
        (None, "b"),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(2, generate_text(1, 9)), (None, "b"), (5, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
