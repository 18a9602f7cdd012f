"""Queries that run each operator with production settings on the full tables of a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.llm.exact_dedup import exact_duplicates
from docklens.llm.jaccard_join import find_near_duplicates
from docklens.llm.mixing import mix_sources
from docklens.llm.packing import pack_pieces
from docklens.llm.quality_classifier import classify_quality
from docklens.llm.quality_rules import apply_quality_rules
from docklens.llm.shingles import Similarity
from docklens.llm.substring_dedup import remove_repeated_passages
from docklens.llm.token_attribution import attribute_tokens, lead_and_paragraphs
from docklens.llm.tokens import tokenize_into_pieces, tokenizer_path
from docklens.llm.url_filter import ALLOW, BLOCK, extract_declared_links, classify_urls
from docklens.llm.warc import read_archives, resolve_revisits, write_archives
from docklens.operators.frames import create_literal_df
from docklens.sources.scratch import workspace

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Crawl policy as (host, path prefix, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and return the records read back from them."""
    with workspace(spark, "warc") as scratch_dir:
        path = (scratch_dir / "archives").path
        write_archives(read_table(spark, folder, "pages"), path)
        return resolve_revisits(read_archives(spark, path)).drop("archive", "offset")


def url_verdicts(
    spark: SparkSession, folder: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page based on the crawl policy, its declared links and any redirects."""
    pages = read_table(spark, folder, "pages")
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    rules = create_literal_df(
        spark, URL_RULES, "host: string, path: string, verdict: string"
    )
    return classify_urls(pages, rules, links)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), Similarity(3, 90)
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop(
        "identity", "doc"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being labelled high quality."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return classify_quality(docs, labels)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return word counts and the cleaned text's hash."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=35
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    vocab_path = tokenizer_path("word_bpe_49k.json")
    pieces = tokenize_into_pieces(docs, vocab_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mixture in which the sources are approximately balanced."""
    return mix_sources(read_table(spark, folder, "documents")).drop("doc")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and its verdict under rules calibrated per language."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return apply_quality_rules(docs, labels).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        broken_rules,
        "stratum",
        "leniency",
        "risk_bound",
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's first sentence and in each of its paragraphs."""
    docs = read_table(spark, folder, "documents")
    return attribute_tokens(
        docs, lead_and_paragraphs, tokenizer_path("byte_bpe_50k.tiktoken")
    )
