"""Predefined corpus jobs over a directory of Parquet tables. Each job takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from tarebook.llm import (
    decontamination,
    main_text,
    packing,
    quality,
    simhash,
    suffix_dedup,
    toxicity,
)
from tarebook.llm.inputs import read_table, resolve_tokenizer_path
from tarebook.llm.token_counts import with_token_counts
from tarebook.llm.token_ids import with_token_ids

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOXIC_SCORE = 0.7


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context limit."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_counts = with_token_counts(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return docs_with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using language references fitted on the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, quality.fit_references(docs)).drop(
        "text", "lang"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights fitted on the pages that mark up their main content."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.with_main_text(pages, main_text.fit_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a hash of the deduplicated text."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    encoded = with_token_ids(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    pieces = packing.split_into_pieces(encoded, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a summary of the matched items and a contamination flag."""
    index = decontamination.index_corpus(read_table(spark, data_dir, "documents"))
    return decontamination.find_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the ids are held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    return toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        to_json("spans").alias("offending_spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal, and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
