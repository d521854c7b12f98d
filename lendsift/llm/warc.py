"""Write WARC archives (ISO 28500), make them seekable, and read them in parallel.

Spark's writer can only gzip an archive as a single stream, which is not splittable and must be
read sequentially by one task. ``normalise_archives`` does that read once, recompressing each record
as a separate gzip member and listing the members in a sidecar index. After that, any number of
tasks can read the same archive, and fetching a record takes a single seek.

Tasks open archives through ``pyarrow.fs``, which supports mounted directories, HDFS, S3 and GCS.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendsift.llm.columns import text_or_empty
from lendsift.llm.tasks import BATCH_BYTES, elementwise_udf
from lendsift.llm.warc_files import (
    INDEX_SUFFIX,
    RECORD_END,
    read_members,
    rewrite_archive,
    split_record,
)
from lendsift.operators.joins import join_on_key
from lendsift.sources.locations import Location
from lendsift.sources.workspace import scratch_space

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, url string"
)
RECORD_SCHEMA = (
    "archive string, offset bigint, "
    "fields map<string, string>, http_fields map<string, string>, payload binary"
)

# At about 150 bytes per duplicated payload, this caps the broadcast at 30 MB.
MAX_BROADCAST_PAYLOADS = 200_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    output_path: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
) -> None:
    """Write one record per page to a new directory of archives, each a single gzip stream.

    The payload is the UTF-8 encoded ``html``, of any length; null is treated as empty. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id`` becomes a
    response record and the others become revisit records without a payload. Rows tied on that ID
    are all responses, and a null ID ranks lowest. A null ``url`` becomes ``about:blank``, and line
    breaks in URLs are percent-encoded. Empty input produces no records. Other columns are ignored.
    """
    payloads = pages.select("page_id", "url", text_or_empty("html").alias("payload"))
    records = payloads.withColumn("sha1", F.sha1("payload"))
    with scratch_space(pages.sparkSession) as scratch:
        by_digest = records.where(
            F.octet_length("payload") >= min_revisit_bytes
        ).groupBy("sha1")
        digest_stats = by_digest.agg(
            F.max("page_id").alias("original"), F.count("*").alias("n_pages")
        )
        duplicates = scratch.store(
            digest_stats.where("n_pages > 1").drop("n_pages"), "shared_payloads"
        )
        if duplicates.count() <= MAX_BROADCAST_PAYLOADS:
            records = records.join(F.broadcast(duplicates), "sha1", "left")
        else:
            records = join_on_key(records, duplicates, "sha1", "left")
        serialized = records.select(_format_record(crawled_at or datetime.now(UTC)))
        with Location(pages.sparkSession, output_path).publishing() as staging:
            serialized.write.text(
                staging.path, compression="gzip", lineSep=RECORD_END.decode()
            )


def normalise_archives(spark: SparkSession, source: str, output_path: str) -> DataFrame:
    """Rewrite the ``*.gz`` archives at ``source`` to a new directory, one gzip member per record.

    Record bytes and order are preserved regardless of the source's member boundaries, and an empty
    archive stays empty. Each ``NAME.warc.gz`` gets a sidecar ``NAME.warc.gz.idx`` with one JSON line
    per record, matching ``INDEX_SCHEMA``. A corrupt archive fails the job, and the directory is only
    published once complete. Returns ``source``, ``archive``, ``n_records`` and ``n_bytes`` per file.
    """
    files = spark.read.load(source, "binaryFile", pathGlobFilter="*.gz")
    files = files.select(F.col("_metadata.file_path").alias("source"))
    archives = files.withColumn(
        "archive", elementwise_udf(_archive_name, "string")("source")
    )
    output_dir = Location(spark, output_path)
    with output_dir.publishing() as staging:
        rewrite_udf = elementwise_udf(
            rewrite_archive, "struct<n_records: bigint, n_bytes: bigint>"
        )
        rewritten = archives.select(
            "*", rewrite_udf("source", F.lit(staging.uri), "archive").alias("sizes")
        )
        manifest = (staging / "manifest").create_table(
            rewritten.select(*archives.columns, "sizes.*")
        )
        if collision := manifest.groupBy("archive").count().where("count > 1").first():
            raise ValueError(
                f"several archives at {source} would be named {collision.archive}"
            )
    return (output_dir / "manifest").read_table(manifest.schema)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes of a normalised directory, one ``INDEX_SCHEMA`` row per record."""
    reader = spark.read.options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
    return reader.json(archive_dir, INDEX_SCHEMA)


def read_records(
    spark: SparkSession, archive_dir: str, index_filter: Column | None = None
) -> DataFrame:
    """Read normalised archives as ``RECORD_SCHEMA`` rows, optionally filtering on the index."""
    folder_uri = Location(spark, archive_dir).uri
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive, offset, record in _read_indexed_records(batches, folder_uri):
            rows.append(
                dict(zip(schema.names, (archive, offset, *split_record(record))))
            )
            n_bytes += len(record)
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    index = read_index(spark, archive_dir).where(
        F.lit(True) if index_filter is None else index_filter
    )
    return index.select("archive", "offset", "length").mapInArrow(
        fetch_records, RECORD_SCHEMA
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Extract per-page metadata from records written by ``write_archives``.

    Size and digest are computed from the payload for responses and read from headers for revisits.
    """
    fields = F.col("fields")
    is_revisit = F.col("fields")["warc-type"] == "revisit"
    declared_size = F.col("http_fields")["content-length"].cast("bigint")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return records.withColumn("sha1", F.sha1("payload")).select(
        fields["warc-page-id"].cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(_base32("sha1"))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["warc-refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def _archive_name(source_uri: str) -> str:
    stem = unquote(source_uri.rpartition("/")[2]).removesuffix(".gz")
    return stem.removesuffix(".txt").removesuffix(".warc") + ARCHIVE_SUFFIX


def _read_indexed_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[tuple[str, int, bytes]]:
    for batch in batches:
        for archive, entries in groupby(batch.to_pylist(), itemgetter("archive")):
            byte_ranges = [(entry["offset"], entry["length"]) for entry in entries]
            records = read_members(f"{folder_uri}/{quote(archive)}", byte_ranges)
            yield from (
                (archive, offset, record)
                for record, (offset, _) in zip(records, byte_ranges)
            )


def _base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex column to 32 base32 digits, in chunks of ten hex digits."""
    chunks = (
        F.conv(F.substring(sha1_col, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(page_id_col: str, date: str) -> Column:
    """Build a name-based UUID, so a revisit can derive the ID of the response it refers to."""
    digest = F.md5(F.concat_ws(" ", F.lit(date), page_id_col, "sha1"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(fields[name]).cast("string"))
        for name in fields
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _format_record(crawled_at: datetime) -> Column:
    date = crawled_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = F.isnotnull("original") & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", date),
        "WARC-Date": date,
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original", date)),
        "WARC-Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header, body).alias(
        "record"
    )
