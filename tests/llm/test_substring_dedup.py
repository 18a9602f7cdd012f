import random
from collections import Counter

import pyarrow as pa
import pytest

from docklens.llm.shards import ShardedCorpus
from docklens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ["doc_id", "n_words", "n_removed", "text"]


def reference_substring_dedup(rows, width: int) -> Counter:
    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_positions = {i + offset for i in starts for offset in range(width)}
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return expected


def test_edge_case_rows_match_reference(spark):
    result_df = remove_repeated_passages(documents(spark, edge_case_rows()), 35)
    assert collect_multiset(result_df, *COLUMNS) == reference_substring_dedup(
        edge_case_rows(), 35
    )


def test_detects_repeats_at_any_offset_but_not_below_min_length(spark):
    rows = [
        (
            100 * size + prefix_len,
            f"{generate_text(size + prefix_len, prefix_len)} <{size}-{prefix_len} {passage} {prefix_len}-{size}>",
        )
        for size in (34, 35)
        for passage in [generate_text(-size - 1000, size)]
        for prefix_len in range(20)
    ]
    for row in remove_repeated_passages(documents(spark, rows), 35).collect():
        size, prefix_len = divmod(row.doc_id, 100)
        assert list(map(tuple, row.removed)) == [(prefix_len + 1, prefix_len + 36)] * (
            size == 35
        )


@pytest.mark.parametrize("width, crowded_hits", [(1, 2000), (12, 2000), (13, 3)])
def test_two_word_vocabulary_matches_reference(spark, width, crowded_hits):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(80)]
    result_df = remove_repeated_passages(
        documents(spark, rows), width, crowded_hits, shard_bytes=900
    )
    assert collect_multiset(result_df, *COLUMNS) == reference_substring_dedup(
        rows, width
    )


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = [(None, generate_text(0, 40))] * 300 + [
        (n, generate_text(n, 40)) for n in range(1, 600)
    ]
    docs = documents(spark, rows)
    shard_sizes_df = ShardedCorpus(docs, 20_000).visit(
        spark.range(1).toDF("shard"),
        lambda shard: pa.table({"n": [len(shard.docs)]}),
        "n long",
    )
    assert max(size for (size,) in shard_sizes_df.collect()) < 100
    result_df = remove_repeated_passages(docs, 35, shard_bytes=20_000)
    assert collect_multiset(result_df, *COLUMNS) == reference_substring_dedup(rows, 35)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
