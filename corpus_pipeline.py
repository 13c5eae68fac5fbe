"""From raw documents to token ids: filter, remove copies, mix, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import exact_dedup, jaccard, mixing, quality, queries
from farebox.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts.

    Null and empty texts are scored like any other; repeated rows are kept or
    dropped together.  A score at the limit is accepted.
    """
    score = max(docs.columns, key=len) + "_score"  # longer than any column of the documents
    scored = quality.score_quality(docs, queries.fitted_quality(spark, docs, sf_dir), name=score)
    return scored.where(F.col(score) >= queries.GOOD).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the longest, then the one with the smallest id.

    Null and empty texts are equal to each other; of repeated rows one stays.
    """
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts.

    Null, empty and very short texts are similar to equal ones only; of repeated rows one stays.
    """
    return jaccard.drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents repeated or left out so that sources reach their target weights.

    Texts without words, null ones included, are left out; documents without a source form one of their own.
    """
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the SentencePiece ids and of the text decoded from them.

    One row for each document, repeated ones too; a null text counts as empty.
    """
    return queries.piece_digests(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
