"""Named queries that run each operator with production settings on a table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsift.llm import chunking, packing, quality, sharding, simhash, toxicity, warc
from lendsift.llm.columns import DOC_ID, TEXT, utf8_bytes
from lendsift.llm.tokenizing import DECODED, IDS, Tokenizer, n_tokens
from lendsift.llm.urls import ALLOW, BLOCK, UrlRule
from lendsift.sources.tables import read_table
from lendsift.sources.workspace import new_scratch_location, scratch_space

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
N_SHARDS = 40
N_FOLDS, HELD_OUT_FOLD = 4, 2
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def load_production_tokenizer(directory: str | None = None) -> Tokenizer:
    """Load the corpus tokenizer from ``directory``, falling back to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        Path(directory or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% fold held out for model evaluation."""
    return (
        F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % N_FOLDS == HELD_OUT_FOLD
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on ``documents`` and ``labels``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.ToxicityModel.fit(_read_documents(spark, data_dir), labels)


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit one sequence, each with ``ids`` and ``ids_crc32``."""
    encoded = load_production_tokenizer().encode(docs.select(DOC_ID, TEXT))
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", F.crc32(IDS))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen passages removed, along with the removed byte spans."""
    deduplicated = chunking.remove_repeated_passages(_read_documents(spark, data_dir))
    n_bytes = F.aggregate(
        chunking.REMOVED_SPANS,
        F.lit(0),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.withColumn("n_removed_bytes", n_bytes.cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    fingerprint_hex = F.lower(
        F.lpad(F.hex(simhash.FINGERPRINT), simhash.N_BITS // 4, "0")
    )
    return groups.withColumn(simhash.FINGERPRINT, fingerprint_hex)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scored = train_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    predicted = (
        (F.col(toxicity.SCORE) >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        DOC_ID, is_held_out().alias("held_out"), toxicity.SCORE, predicted
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to seekable WARC archives with deduplicated payloads and read them back."""
    seekable_path = new_scratch_location(spark, "archives").path
    with scratch_space(spark) as scratch:
        streams_path = (scratch.folder / "streams").path
        warc.write_archives(read_table(spark, data_dir, "pages"), streams_path)
        warc.normalise_archives(spark, streams_path, seekable_path)
    return warc.describe_pages(warc.read_records(spark, seekable_path))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence id, offset and checksum of each document piece."""
    pieces = checksummed_pieces(_read_documents(spark, data_dir))
    return packing.pack(pieces.drop(IDS), SEQUENCE_TOKENS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    tokenizer = load_production_tokenizer()
    return tokenizer.decode(tokenizer.encode(_read_documents(spark, data_dir))).select(
        DOC_ID,
        n_tokens().alias("n_tokens"),
        F.sha2(IDS, 256).alias("ids_sha256"),
        F.sha2(DECODED, 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it is kept, and its failed rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed = F.col(quality.FAILED_RULES)
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.apply_rules(_read_documents(spark, data_dir)).select(
        DOC_ID,
        *(f"{quality.METRICS}.{name}" for name in metric_names),
        F.arrays_overlap(failed, base_rules).alias("base_failed"),
        (F.size(failed) == 0).alias("kept"),
        F.array_join(failed, ",").alias(quality.FAILED_RULES),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    ``grown_shard`` is null: shards are balanced by bytes, so a key alone cannot predict the
    assignment after more shards are added.
    """
    checksummed = _read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(utf8_bytes())
    )
    return sharding.assign_shards(checksummed, N_SHARDS).select(
        DOC_ID,
        sharding.SIZE,
        "text_crc32",
        F.lit("bytes").alias("law"),
        sharding.SHARD,
        sharding.SLOT,
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(DOC_ID, TEXT)
