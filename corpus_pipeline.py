"""From crawled documents to packed training sequences.

Each stage takes ``(spark, docs, source)`` and returns a DataFrame; ``run``
writes every stage's result as Parquet and rereads it for the next, so a lost
executor costs one stage's tasks at most. All stages but the last return the
columns of ``documents``, with ``text`` and ``n_chars`` as the stage leaves them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import jobs, line_rules, pack_sequences, preference_ranking, sentence_spans, shingle_join
from scrubline.llm.word_ids import tokenizer_file
from scrubline.scratch import new_run_dir


def _rewritten(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def keep_by_line_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly furniture; the others keep the lines that pass."""
    judged = line_rules.judge_lines(docs, "text", "_judged").where("_judged.kept")
    return _rewritten(judged, F.col("_judged.text")).select(docs.columns)


def keep_by_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents whose learnt quality score is below the pass mark; the model is fitted on all labelled documents."""
    labels = spark.read.parquet(f"{source}/labels.parquet")
    model = jobs.fit_quality(spark.read.parquet(f"{source}/documents.parquet"), labels)
    return docs.where(preference_ranking.score(F.col("text"), model) >= preference_ranking.PASS_SCORE)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the smallest id of each group of near copies (five-word shingles, 80 percent in common).

    Rows without an id cannot be told apart and stay; rows that repeat an id stay or go together.
    """
    groups = shingle_join.similar_groups(docs)
    # Written first, so that their size is known and the texts are not shuffled to drop a few of them.
    path = new_run_dir(spark, "copies")
    groups.where("doc_id <> component_id").select("doc_id").distinct().write.parquet(path)
    copies = spark.read.parquet(path)
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut sentences that repeat a passage of an earlier document; documents left without text go."""
    cut = _rewritten(sentence_spans.remove_repeated_spans(docs), F.col("text"))
    return cut.where("n_chars > 0").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Each document's place in training sequences of 4096 tokens."""
    return pack_sequences.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, room=4096)


STAGES = [
    ("quality rules", keep_by_line_rules),
    ("quality classifier", keep_by_quality),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents of ``source``."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
