"""Queries that run the text operators with production settings on a directory of tables.

Tokenizer files are read from `tokenizer_dir`, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.bpe import decode_ids, encode_texts, load_bpe
from hazeline.llm.html_text import extract_main_text
from hazeline.llm.licenses import scan_licenses
from hazeline.llm.packing import pack_chunks
from hazeline.llm.periodic_runs import find_periodic_runs
from hazeline.llm.pieces import tokenize_and_chunk
from hazeline.llm.quality import evaluate_quality
from hazeline.llm.simhash import near_duplicate_groups
from hazeline.llm.suffix_dedup import remove_repeated_passages
from hazeline.llm.toxicity import ToxicityModel, score_toxicity
from hazeline.llm.toxicity_training import fit_toxicity
from hazeline.llm.url_filter import classify_urls, parse_url_parts
from hazeline.llm.warc import read_warc, write_warc
from hazeline.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from hazeline.sources.tables import Tables
from hazeline.workspace import make_unique_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
RUN_WORDS, RUN_REPEATS = 6, 4
PASSAGE_BYTES = 50
WHITENED_COMPONENTS = 8
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = """
VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
       ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
AS rules (host, path, verdict)
"""
# Hostname keywords that indicate gambling, pharma spam, pornography or ad tracking.
SPAM_HOST = (
    r"(^|[.-])(ads|adserver|bets|betting|casino|pills|poker|porn|viagra|xxx)([.-]|$)"
)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = Tables(spark, sf_dir)["documents"]
    return near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate."""
    texts_df = extract_main_text(Tables(spark, sf_dir)["pages"])
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared licenses, license category and matching sentences."""
    licenses_df = scan_licenses(
        Tables(spark, sf_dir)["documents"].select("doc_id", "text")
    )
    return licenses_df.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    tables = Tables(spark, sf_dir)
    docs = tables["documents"]
    scored_df = score_toxicity(docs, toxicity_model(docs, tables["labels"]))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = evaluate_quality(Tables(spark, sf_dir)["documents"])
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a blocklist of spam hosts."""
    pages_df = Tables(spark, sf_dir)["pages"].select("page_id", "url")
    hosts_df = pages_df.select(parse_url_parts("url")[0].alias("host"))
    blocklist_df = hosts_df.filter(F.col("host").rlike(SPAM_HOST)).distinct()
    classified_df = classify_urls(pages_df, spark.sql(URL_RULES), blocklist_df)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "listed_host"
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model = load_bpe(_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER))
    encoded_df = encode_texts(
        Tables(spark, sf_dir)["documents"].select("doc_id", "text"), model
    )
    return decode_ids(encoded_df, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the records read back from them."""
    path = make_unique_path(spark, "warc")
    write_warc(Tables(spark, sf_dir)["pages"], path)
    records_df = read_warc(spark, path)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return sequence_layout(Tables(spark, sf_dir)["documents"], tokenizer_dir)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    docs = Tables(spark, sf_dir)["documents"].select("doc_id", "text")
    n_removed = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_passages(docs, PASSAGE_BYTES).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run go to the first. `exponent_milli` is its number of periods times 1000.
    """
    longest_run_sql = "get(filter(runs, run -> run.length = top), 0)"
    run_lines_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return (
        find_periodic_runs(docs.select("doc_id", "text"), RUN_WORDS, RUN_REPEATS)
        .select("*", F.explode(F.array(F.array_max("runs.length"))).alias("top"))
        .withColumn("longest", F.expr(longest_run_sql))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def whitening_report(vectors: DataFrame) -> DataFrame:
    """Return the whitened coordinates of each integer `embedding`, per `vec_id` and component.

    `n` is the vector count. `deviation` is a vector's exact squared distance from the mean, times
    `n` squared; it is null on 64-bit overflow.
    """
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    valid_df = vectors.filter(is_valid_vector("embedding", len(model.mean))).select(
        "vec_id", "embedding"
    )
    dimension_sums_df = (
        valid_df.select(F.posexplode("embedding")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = F.lit([total for _, total in sorted(dimension_sums_df.collect())]).cast(
        "array<long>"
    )
    n = F.lit(model.count).cast("long")
    zero = F.lit(0).cast("long")
    scaled_diffs = F.zip_with(
        "embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)
    )
    deviation = F.aggregate(
        scaled_diffs, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    whitened_df = whiten(valid_df, model).withColumn("deviation", deviation)
    return whitened_df.select("*", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(valid_df, model)).alias("identity_error"),
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set, whose labels are used only for testing."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding held-out labels."""
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack `docs`, returning chunk positions with a checksum in place of token ids."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, WORD_TOKENIZER)
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_chunks(checksummed_df, SEQUENCE_TOKENS)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
