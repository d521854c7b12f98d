"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. All stages but
the last preserve their input columns, including arbitrarily named extra columns. Nulls in columns
other than ``doc_id`` and ``text`` pass through, texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lendsift.llm import chunking, packing, quality, queries, simhash
from lendsift.sources.tables import read_table
from lendsift.sources.workspace import materialize, scratch_space


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``.

    Null, empty and duplicate texts are kept.
    """
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts.

    Duplicate rows get the same result.
    """
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates.

    Null ids sort last, and all texts with no words form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop any documents left blank as a result.

    Null and empty texts are unchanged. Rows with the same id and text get the same result.
    """
    return chunking.drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence.

    Every input row produces at least one piece; a null text produces only the end token.
    """
    return packing.pack(queries.checksummed_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    *filters, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as scratch:
        for name, stage in filters:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
