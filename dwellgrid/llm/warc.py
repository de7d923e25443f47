"""Read and write web archives (WARC) as a table of chunked records.

A record is a sequence of rows keyed by ``record_id`` and ``chunk_no``, each with a bounded chunk of
the payload and a running digest. The writer and reader hold at most one batch of chunks in memory,
regardless of record size.
"""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.llm.batches import MIB, arrow_schema
from dwellgrid.llm.warc_format import RecordWriter, read_chunks
from dwellgrid.sources.files import HadoopFolder
from dwellgrid.sources.scratch import materialise

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 256 * MIB
MIN_REVISIT_BYTES = 1000
CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, data binary, running_bytes long, "
    "running_digest string, record_type string, date string, target_uri string, "
    "refers_to string, content_type string, declared_bytes long, declared_digest string"
)

_MANIFEST = "manifest.parquet"
_MANIFEST_SCHEMA = "path string, n_records long, n_bytes long"
_BATCH_BYTES = 32 * MIB


def mark_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Set ``refers_to`` on records whose ``payload`` duplicates that of another record.

    Among records with identical payloads of at least ``min_bytes``, the one with the highest
    (``priority``, ``record_id``) is the original and the others refer to it. Duplicates of the
    original row also store the payload. Only digests are grouped, so a payload can have any number
    of duplicates.
    """
    digests = records.filter(F.octet_length("payload") >= min_bytes).select(
        "record_id", "priority", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    digests = materialise(digests.dropna(subset="record_id"))
    original_id = F.max(F.struct("priority", "record_id"))["record_id"].alias(
        "original"
    )
    originals = (
        digests.groupBy("digest")
        .agg(original_id, F.count("*").alias("n"))
        .filter("n > 1")
    )
    # Materialise before joining back so that Spark can split partitions skewed by a hot digest.
    revisits = digests.join(materialise(originals), "digest").filter(
        "record_id != original"
    )
    revisits = materialise(
        revisits.select("record_id", "digest", "original").distinct()
    )

    join_condition = (F.col("row.record_id") == F.col("record_id")) & (
        F.unhex(F.sha2("row.payload", 256)) == F.col("digest")
    )
    marked = records.select(F.struct("*").alias("row")).join(
        revisits, join_condition, "left"
    )
    row = F.col("row").withField("refers_to", F.col("original"))
    return marked.select(row.alias("row")).select("row.*")


def write_archives(
    records: DataFrame,
    folder: str,
    date: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row to ``.warc.gz`` files in a new folder and return their manifest.

    Uses ``record_id``, ``target_uri``, ``content_type``, ``payload`` and ``refers_to``; other
    columns are ignored. Rows with ``refers_to`` become revisit records and the rest become
    responses. A null payload defaults to empty, a null target URI to the record id, and a null id
    to one derived from the digest. Each task attempt writes its own files and the manifest lists
    only those from successful attempts, so executor failure neither drops nor duplicates records.
    """
    spark = records.sparkSession
    output_folder = HadoopFolder(spark, folder)
    output_uri = output_folder.uri()
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (row for batch in batches for row in batch.to_pylist())
        for first_chunk in chunks:
            path = f"{output_uri}/{uuid4().hex}.warc.gz"
            entry = _write_archive(
                path, chain([first_chunk], chunks), timestamp, archive_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])

    manifest = _chunk_payloads(records, chunk_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(output_folder.child(_MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path``, ``n_records`` and ``n_bytes`` of each archive written to a folder."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        HadoopFolder(spark, folder).child(_MANIFEST)
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or ``.gz`` archive at each ``path`` into rows of ``CHUNK_SCHEMA``.

    Every record has at least one chunk, which may be empty. ``running_bytes`` and the SHA-1
    ``running_digest`` are cumulative, so the last chunk has the values for the whole payload.
    The ``declared_*`` columns come from the headers; for a revisit they describe the referenced
    payload. Null paths are skipped. A corrupt archive fails the job instead of dropping records.
    """
    schema = arrow_schema(CHUNK_SCHEMA)
    chunks_per_batch = min(max(_BATCH_BYTES // chunk_bytes, 1), 4096)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, path = _resolve_filesystem(uri)
            with io.BufferedReader(fs.open_input_stream(path), MIB) as stream:
                chunks = read_chunks(stream, chunk_bytes)
                while rows := list(islice(chunks, chunks_per_batch)):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path").dropna()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with its full payload size and digest, without a shuffle.

    ``is_intact`` is false if a stored payload does not match its declared digest.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    size = F.when(is_revisit, F.col("declared_bytes")).otherwise(F.col("running_bytes"))
    digest = F.when(is_revisit, F.col("declared_digest")).otherwise(
        F.col("running_digest")
    )
    return chunks.filter("is_last").select(
        *(
            "record_id",
            "record_type",
            "date",
            "target_uri",
            "refers_to",
            "content_type",
        ),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
        F.coalesce(digest == F.col("declared_digest"), F.lit(True)).alias("is_intact"),
    )


def _chunk_payloads(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each payload into chunks, which stay contiguous and ordered as there is no shuffle."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    normalised = records.select(
        F.coalesce("record_id", F.concat(F.lit("urn:sha1:"), F.sha1(payload))).alias(
            "record_id"
        ),
        F.col("target_uri").cast("string"),
        F.col("refers_to").cast("string"),
        F.coalesce("content_type", F.lit("application/octet-stream")).alias(
            "content_type"
        ),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
        F.when(F.col("refers_to").isNull(), payload)
        .otherwise(F.lit(b""))
        .alias("stored"),
    )
    size = F.octet_length("stored")
    start = F.col("start")
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(chunk_bytes))
    chunks = normalised.withColumn("start", F.explode(starts))
    data = F.substring("stored", start + 1, F.lit(chunk_bytes))
    chunks = chunks.withColumns({"data": data, "is_last": size - start <= chunk_bytes})
    return chunks.drop("stored", "start")


def _write_archive(
    uri: str, chunks: Iterator[dict], date: str, archive_bytes: int
) -> dict:
    """Write whole records until the file reaches ``archive_bytes`` and return its manifest entry.

    The file is written under a temporary name and renamed once complete.
    """
    fs, path = _resolve_filesystem(uri)
    n_records = n_bytes = 0
    with fs.open_output_stream(
        f"{path}.open", compression=None, buffer_size=MIB
    ) as stream:
        writer = None
        for chunk in chunks:
            writer = writer or RecordWriter(stream, chunk, date)
            writer.write(chunk["data"])
            if chunk["is_last"]:
                writer.close()
                writer, n_records, n_bytes = None, n_records + 1, stream.tell()
                if n_bytes >= archive_bytes:
                    break
    fs.move(f"{path}.open", path)
    return {"path": uri, "n_records": n_records, "n_bytes": n_bytes}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
