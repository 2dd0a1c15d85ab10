"""Jobs that run each corpus operator on its full input table in `data_dir` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    regexp_extract,
    when,
    xxhash64,
)

from wardflow.llm.class_model import train_class_model
from wardflow.llm.frames import word_count
from wardflow.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from wardflow.llm.near_duplicates import find_near_duplicates
from wardflow.llm.neighbours import build_index
from wardflow.llm.packing import pack_documents
from wardflow.llm.pseudonyms import pseudonymize
from wardflow.llm.quality_rules import MAX_REPEAT_PERCENT, MIN_WORDS, apply_rules
from wardflow.llm.quality_vote import fit_knn_quality_model
from wardflow.llm.signatures import Similarity
from wardflow.llm.url_templates import UrlRule, filter_urls
from wardflow.llm.warc import read_archives, write_archives
from wardflow.operators.joins import splittable_join
from wardflow.session import log
from wardflow.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3

# The config key contains "secret" so that Spark redacts its value in logs.
PSEUDONYM_KEY_CONF = "spark.wardflow.pseudonyms.secret"
_DEMO_KEY = "trial key, known to everyone"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session config, falling back to a public key that is only suitable for demos."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return _DEMO_KEY


def build_default_mix(docs: DataFrame) -> Mix:
    """Mix up to the word count of `docs`, with round-robin source weights 5, 2, 1 and at most three uses per document."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_uses=3
    )


def pack_default_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents by word count, placing duplicate texts in separate sequences."""
    doc_sizes = docs.select(
        "doc_id",
        word_count("text").alias("size"),
        "source",
        xxhash64("text").alias("cluster"),
    )
    return pack_documents(doc_sizes, capacity=2048, max_sources=4)


def _in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold, out of five. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its path template.

    If the URL path ends in a document id, the page takes that document's quality label, if any.
    """
    doc_id = regexp_extract(
        "url", r"://[^?#]*/([0-9]+)(?:/|\.html)?(?:[?#]|$)", 1
    ).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    return filter_urls(splittable_join(pages, labels, ["doc_id"], "left"), URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-word sequences, each with at most four sources and no duplicate texts."""
    return pack_default_sequences(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by 80% word bigram similarity, and keep the first document in each cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words=2)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and list the records."""
    archive_dir = output_dir or new_scratch_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = col("headers")
    content_length = regexp_extract("http_head", r"Content-Length: ([0-9]+)", 1).cast(
        "long"
    )
    return read_archives(spark, archive_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        when(headers["warc-type"] == "revisit", content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        "payload_digest",
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours, excluding self, for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors, k=5).search(vectors.filter("vec_id % 50 = 0"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document metrics and apply the quality rules. `base_failed` flags short or repetitive documents."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        report=metrics,
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    return build_default_mix(read_table(spark, data_dir, "documents")).account()


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with keyed, format-preserving pseudonyms."""
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class bigram model on four of the five folds and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_class_model(docs.filter(~_in_fold(1))).score(docs)
    return scores.select("doc_id", _in_fold(1).alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-nearest-neighbours vote, holding out one fifth of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_in_fold(0))
        .selectExpr("doc_id", "quality AS label")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = fit_knn_quality_model(docs, labels).score(docs)
    return scores.select("doc_id", _in_fold(0).alias("held_out"), "score", predicted)
