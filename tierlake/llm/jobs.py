"""Ready-made jobs ``(spark, tables_dir) -> DataFrame`` over documents and web pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.class_language_model import score_text
from tierlake.llm.decontamination import find_benchmark_passages
from tierlake.llm.example_packing import pack_examples
from tierlake.llm.line_dedup import remove_repeated_lines
from tierlake.llm.near_dedup import near_duplicates
from tierlake.llm.packing import pack_documents
from tierlake.llm.personal_data import PLAIN_KINDS, SCORED_KINDS, find_personal_data
from tierlake.llm.phrase_fingerprint import fingerprint_documents
from tierlake.llm.quality import score_quality, train_quality_model
from tierlake.llm.ranked_search import search
from tierlake.llm.url_filter import UrlFilter, labelled_by_terms
from tierlake.llm.warc import page_records, register
from tierlake.llm.whitening import whiten
from tierlake.workspace import new_run_dir

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Words of gambling, adult, medicine, advertising and malware sites, which label URLs for the trees.
UNWANTED_TOPICS = (
    "bet", "bets", "betting", "bingo", "casino", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
    "adult", "dating", "escort", "nude", "porn", "sex", "xxx",
    "cialis", "pharmacy", "pills", "steroids", "viagra",
    "ad", "ads", "adserver", "banner", "popup", "spam", "tracker", "tracking",
    "crack", "keygen", "malware", "phishing", "torrent", "warez",
)
#: Documents with a lower quality score are poor.
QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold() -> F.Column:
    """The fifth of the documents that an id falls into, 0 to 4."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL; the trees learn from hosts named after unwanted topics."""
    pages = _table(spark, tables_dir, "pages")
    return UrlFilter(labelled_by_terms(pages, UNWANTED_TOPICS)).judge(pages, URL_RULES)


def _vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), _vocabulary_file(), keep_tokens=False).drop("tokens")


def packed_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens with at most 256 segments."""
    return pack_examples(_table(spark, tables_dir, "documents"), _vocabulary_file(), keep_tokens=False).drop("tokens", "loss_tokens")


def documents_like_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most, and the rarest, words with each benchmark item."""
    return search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight principal components of all, with unit variance each."""
    return whiten(_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages that documents hold, word for word or nearly so."""
    return find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document is in, over sets of word pairs."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of whole lines that earlier ones have."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives that hold each large payload once, and list what they hold."""
    register(spark)
    path = new_run_dir(spark, "archive")
    page_records(_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit"))
    page = F.substring_index("record_id", ":", -1).cast("long")
    return read.select(
        page.alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS),
        F.sha2(joined(of(*PLAIN_KINDS)), 256).alias("base_sha256"),
        joined(of(*PLAIN_KINDS, *SCORED_KINDS)).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = train_quality_model(docs, labels.where(_fold() != 0))
    return score_quality(docs, model).select(
        "doc_id",
        (_fold() == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a class-based language model finds every document; a fifth is held out."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold() == 1)
    return score_text(docs, "held_out")


def phrase_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fingerprint of every document, of an edited version, and how alike they are."""
    found = fingerprint_documents(_table(spark, tables_dir, "documents"))
    text = {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")}
    return found.withColumns(text)
