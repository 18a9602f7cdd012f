import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docklens.llm.mixing import MixtureConfig, mix_sources, sample_mixed_documents
from tests.llm.corpus import collect_multiset, documents, edge_case_rows, split_words

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"large": 9000, "middle": 900, None: 100}


@pytest.fixture(scope="module")
def docs(spark):
    """Build ten-token documents: nine words plus an end-of-document token."""
    sources = [
        source for source, tokens in SOURCE_SIZES.items() for _ in range(tokens // 10)
    ]
    return documents(
        spark,
        [(n, "word " * 9, name) for n, name in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def test_weights_match_target_entropy_and_blocks_fill_token_budgets(docs):
    config = MixtureConfig(entropy_bits=1.2, max_epochs=50, block_tokens=100)
    samples = mix_sources(docs, config).orderBy("progress").collect()
    weights = {row.source: row.weight for row in samples}
    raw_weights = {
        source: tokens ** samples[0].exponent for source, tokens in SOURCE_SIZES.items()
    }
    assert weights == pytest.approx(
        {name: raw_weights[name] / sum(raw_weights.values()) for name in raw_weights}
    )
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.2, abs=1e-4)
    for source, source_tokens in SOURCE_SIZES.items():
        source_rows = [row for row in samples if row.source == source]
        assert len(source_rows) == round(weights[source] * 10_000) // 10
        assert [round(row.progress * row.budget) / 10 for row in source_rows] == list(
            range(len(source_rows))
        )
        assert [row.epoch for row in source_rows] == [
            10 * i // source_tokens for i in range(len(source_rows))
        ]
        assert len({(row.epoch, row.doc_id) for row in source_rows}) == len(source_rows)

    middle_rows = [row for row in samples if row.source == "middle"]
    epoch0_blocks, epoch1_blocks = (
        [row.block for row in middle_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert epoch0_blocks != epoch1_blocks and sorted(epoch0_blocks) == sorted(
        epoch1_blocks
    )
    assert epoch0_blocks == sorted(epoch0_blocks, key=epoch0_blocks.index)


def test_max_epochs_limits_flattening_and_sampling_is_deterministic(docs):
    config = MixtureConfig(flattening=1, max_epochs=2, budget=5000)
    result_df = mix_sources(docs, config)
    source_counts = collect_multiset(result_df, "source")
    assert source_counts[None,] == 20 and 497 <= source_counts.total() <= 500
    assert collect_multiset(result_df, "doc_id") == collect_multiset(
        mix_sources(docs.repartition(2), config), "doc_id"
    )


def test_zero_flattening_samples_each_edge_case_row_once(spark):
    rows = [
        (doc_id, text, [None, "", "a"][(doc_id or 0) % 3])
        for doc_id, text in edge_case_rows()
    ]
    edge_case_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    config = MixtureConfig(flattening=0)
    expected = Counter((doc_id, len(split_words(text)) + 1) for doc_id, text, _ in rows)
    assert (
        collect_multiset(mix_sources(edge_case_df, config), "doc_id", "n_tokens")
        == expected
    )
    mixed_df = sample_mixed_documents(edge_case_df, config, tokens=F.length("text"))
    assert mixed_df.columns == edge_case_df.columns
    assert collect_multiset(mixed_df, "doc_id", "text", "source") == Counter(rows)


def test_budget_exceeding_max_epochs_raises(docs):
    with pytest.raises(ValueError, match="cannot be drawn"):
        mix_sources(docs, MixtureConfig(max_epochs=2, budget=20_001))


def test_empty_input_returns_no_samples(spark):
    assert mix_sources(documents(spark, [], DOCUMENTS_SCHEMA)).collect() == []
