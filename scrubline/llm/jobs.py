"""The operators applied to the document and page tables of a source folder.

Every function takes ``(spark, source)``; ``source`` holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import embedding_whitening, line_rules, pack_sequences, piece_codec, preference_ranking, repeated_bytes, sentence_spans, shingle_join, token_shards, url_filter, warc_archives
from scrubline.llm.url_filter import Rule
from scrubline.llm.word_ids import tokenizer_file
from scrubline.scratch import new_run_dir

URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
#: Labelled documents whose ``crc32(doc_id) mod 4`` is this are held out of every fit.
HELD_OUT = 2


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def filter_urls(spark: SparkSession, source: str) -> DataFrame:
    """Every crawled page's URL with the rule or model verdict on it."""
    pages = _table(spark, source, "pages")
    model = url_filter.fit(url_filter.label_by_host_words(pages, "url"))
    return url_filter.judge(pages, "page_id", "url", URL_RULES, model)


def judge_documents(spark: SparkSession, source: str) -> DataFrame:
    """Text statistics of every document and whether the line rules keep it."""
    judged = line_rules.judge_lines(_table(spark, source, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(F.col(f"line_rules.{name}").alias(name) for name in names))


def _held_out(doc_id) -> F.Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> preference_ranking.QualityModel:
    """Fit on all labelled documents outside the held-out quarter."""
    learnt = labels.where(F.col("quality").isNotNull() & ~_held_out(F.col("doc_id"))).select("doc_id", "quality")
    measured = docs.select("doc_id", preference_ranking.features(F.col("text")).alias("features"))
    return preference_ranking.fit(measured.join(learnt, "doc_id"), "features", "quality")


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out quarter."""
    docs = _table(spark, source, "documents")
    model = fit_quality(docs, _table(spark, source, "labels"))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), preference_ranking.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= preference_ranking.PASS_SCORE).cast("int"))


def encode_documents(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    return piece_codec.piece_digests(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "digests.*")


def write_token_shards(spark: SparkSession, source: str) -> DataFrame:
    """Token positions and checksums of every document, read back from the shards written for it."""
    path = new_run_dir(spark, "token-shards")
    token_shards.write_shards(_table(spark, source, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_shards.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_sequences.pack(_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, room=4096)


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, with sentence counts."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    cut = sentence_spans.remove_repeated_spans(docs)
    return cut.select("doc_id", F.col("_sentences").alias("n_sentences"), F.col("_removed").alias("n_removed"), "text")


def group_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's group of near copies: at least 85 percent of four-word shingles in common, link by link."""
    return shingle_join.similar_groups(_table(spark, source, "documents"), size=4, percent=85)


def remove_repeated_text(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    left = repeated_bytes.remove_repeated_bytes(_table(spark, source, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding along the 16 leading components; entries are counted in steps of 1/64, from a million up."""
    return embedding_whitening.whiten(_table(spark, source, "embeddings"), scale=64, offset=1_000_000)


def archive_pages(spark: SparkSession, source: str) -> DataFrame:
    """Every page's record, read back by its place in the archives written for it."""
    folder = new_run_dir(spark, "archives")
    warc_archives.write_archives(_table(spark, source, "pages"), f"{folder}/whole")
    warc_archives.normalise(spark, f"{folder}/whole", f"{folder}/members")
    records = warc_archives.read_records(spark, f"{folder}/members")
    # What a record holds is measured again; a revisit only states it.
    size, digest = F.octet_length("payload").cast("long"), F.sha1("payload")
    return records.select(
        "page_id",
        F.coalesce(size, "payload_bytes").alias("payload_bytes"),
        F.coalesce(digest, "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
