import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docklens.llm.token_attribution import (
    attribute_tokens,
    concat_fields,
    lead_and_paragraphs,
)
from docklens.llm.tokens import tokenizer_path
from tests.llm.corpus import collect_multiset, documents, edge_case_rows, generate_text

COLUMNS = ["doc_id", "section", "n_tokens", "n_shared", "doc_tokens"]
SECTIONED_DOCS_SCHEMA = (
    "doc_id long, text string, parts array<struct<kind: string, low: int, high: int>>"
)


def run_token_attribution(docs, sections, rule="majority"):
    return attribute_tokens(
        docs, sections, tokenizer_path("byte_bpe_50k.tiktoken"), rule
    )


def reference_token_attribution(rows, rule: str) -> Counter:
    """Compute expected counts from Hugging Face tokenizer offsets, using the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    expected = Counter()
    for doc_id, text, sections in rows:
        spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
        token_counts, shared_counts = Counter(), Counter()
        for start, end in spans:
            candidates = []
            for index, (_, low, high) in enumerate(sections or []):
                if None not in (low, high) and (low := max(low, start)) < (
                    high := min(high, end)
                ):
                    sort_keys = {"majority": low - high, "first": low, "last": -high}
                    candidates.append((sort_keys[rule], index))
            token_counts[min(candidates)[1] if candidates else None] += 1
            shared_counts.update(
                index for _, index in candidates if len(candidates) > 1
            )
        for index in [
            *range(len(sections or [])),
            *[None] * bool(token_counts[None] or not sections),
        ]:
            expected[
                doc_id, index, token_counts[index], shared_counts[index], len(spans)
            ] += 1
    return expected


@pytest.mark.parametrize("rule", ["majority", "first", "last"])
def test_overlapping_reversed_and_missing_sections_match_reference(spark, rule):
    rng = random.Random(rule)
    bounds = [None, -5, 900, *range(70)]
    rows = [
        (n, text, [("a", *rng.sample(bounds, 2)) for _ in range(n % 9)])
        for n, text in enumerate(
            f"😀字 {generate_text(seed, 9)} <|endoftext|>" for seed in range(90)
        )
    ] + [(None, None, None), (1, "text", None), (2, None, [("a", 0, 4)])]
    result_df = run_token_attribution(
        documents(spark, rows, SECTIONED_DOCS_SCHEMA), F.col("parts"), rule
    )
    assert collect_multiset(result_df, *COLUMNS) == reference_token_attribution(
        rows, rule
    )


def test_lead_and_paragraphs_cover_all_tokens_in_edge_case_rows(spark):
    text = "Version 1.2 is out. It works.\n\nSecond line\r\nThird"
    section_texts = [text[start:end] for _, start, end in lead_and_paragraphs(text)]
    assert section_texts == [
        "Version 1.2 is out. ",
        "It works.\n\n",
        "Second line\r\n",
        "Third",
    ]
    rows = [*edge_case_rows(), (20, text)]
    actual = collect_multiset(
        run_token_attribution(documents(spark, rows), lead_and_paragraphs), *COLUMNS
    )
    sectioned_rows = [(*row, list(lead_and_paragraphs(row[1] or ""))) for row in rows]
    assert actual == reference_token_attribution(sectioned_rows, "majority")
    assert not any(n_tokens for _, section, n_tokens, *_ in actual if section is None)


def test_word_spanning_two_fields_is_counted_once(spark):
    schema = "doc_id long, a string, b string, c string"
    docs = documents(spark, [(1, "under", None, "standing")], schema)
    result_df = run_token_attribution(
        concat_fields(docs, ["a", "b", "c"], ""), F.col("sections")
    )
    assert collect_multiset(result_df, "name", "start", "end") == Counter(
        [("a", 0, 5), ("b", 5, 5), ("c", 5, 13)]
    )
    assert result_df.agg(F.sum("n_tokens") == F.max("doc_tokens")).first()[0]


def test_empty_input_returns_no_counts(spark):
    assert (
        run_token_attribution(documents(spark, []), lead_and_paragraphs).collect() == []
    )
