"""Convert whole-file gzip WARC archives to indexed archives with one gzip member per record, and read them.

A whole-file gzip stream is not splittable, so a single task must read it sequentially. Normalised archives support
random access by offset and parallel reads. Tasks open the files directly, so the directories must be on a file
system that PyArrow can access from every executor.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from salecast.errors import SetupError
from salecast.llm import arrays, warc_records
from salecast.llm.joins import skew_aware_join
from salecast.runtime import materialize, get_shuffle_partitions
from salecast.sources.files import hadoop_path

INDEX_SUFFIX = ".index.jsonl"
RANGE_BYTES = 4 << 20
BATCH_BYTES = 8 << 20

_TEXT = pa.string()
_FIELDS = pa.map_(pa.string(), pa.string())
_REPORT_SCHEMA = pa.schema(
    {
        "source": _TEXT,
        "archive": _TEXT,
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "error": _TEXT,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": _TEXT,
        "offset": pa.int64(),
        "headers": _FIELDS,
        "http_headers": _FIELDS,
        "payload": pa.binary(),
        "stated_digest": _TEXT,
    }
)


def normalize_archives(
    spark: SparkSession, source: str, output_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite each file under ``source`` to a new ``output_dir``, with one gzip member per record and a sidecar index.

    Returns ``(source, archive, n_records, n_bytes, error)`` per file. Record order and bytes are preserved. Sources
    may be single-member gzip, multi-member gzip or uncompressed. For a corrupt file, records before the corruption
    are kept and ``error`` describes the problem. Empty files are skipped. Task retries are idempotent.
    """
    output_uri = _create_output_dir(spark, output_dir)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            name = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
            archive = f"{output_uri}/{name}-{hashlib.sha1(path.encode()).hexdigest()[:16]}.warc.gz"
            report = warc_records.split_into_members(
                path, archive, archive + INDEX_SUFFIX, level
            )
            yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    paths = files.select(col("_metadata.file_path").alias("path"))
    return materialize(
        paths.mapInArrow(normalize_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read ``(archive, offset, length, record_type, record_id, url)`` for every record in a normalised directory."""
    reader = spark.read.schema(
        "offset long, length long, record_type string, record_id string, url string"
    )
    archive = regexp_replace("_metadata.file_path", rf"\Q{INDEX_SUFFIX}\E$", "")
    return reader.json(archive_dir, pathGlobFilter=f"*{INDEX_SUFFIX}").select(
        archive.alias("archive"), "*"
    )


def read_records(index: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read ``(archive, offset, headers, http_headers, payload, stated_digest)`` for the given index rows.

    Members that start in the same ``range_bytes`` range of an archive are fetched in one read. Header names are
    lowercased. ``payload`` is the HTTP body, or the entire content block for non-HTTP records. ``stated_digest``
    is the hex-encoded payload SHA-1 declared in the record header, if present.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for archive, members in (
            row for batch in batches for row in zip(batch["archive"], batch["members"])
        ):
            for record in _read_range(archive.as_py(), members.as_py()):
                records.append(record)
                buffered_bytes += len(record["payload"]) + 4 * arrays.ROW_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    ranges = index.select(
        "archive", "offset", "length", floor(col("offset") / range_bytes).alias("range")
    )
    ranges = ranges.repartition(
        get_shuffle_partitions(index.sparkSession), "archive", "range"
    ).groupBy("archive", "range")
    ranges = ranges.agg(
        sort_array(collect_list(struct("offset", "length"))).alias("members")
    )
    return ranges.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def write_whole_file_archives(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 1000, level: int = 1
) -> None:
    """Write ``(page_id, url, html)`` rows to a new ``output_dir``, as one gzip WARC stream per partition.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the others become revisit records. Null html is written as an empty payload and a null url
    as ``about:blank``. Rows with a null id become responses without a page id header. Duplicate rows are all
    written. Other columns are ignored.
    """
    output_uri = _create_output_dir(pages.sparkSession, output_dir)
    crawl_id = uuid.uuid4()
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            archive = f"{output_uri}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            with warc_records.publishing(archive) as raw, gzip.GzipFile(
                "", "wb", level, raw, mtime=0
            ) as stream:
                for batch in arrays.slice_batches(
                    chain([first_batch], batches), "payload"
                ):
                    stream.write(
                        b"".join(
                            warc_records.build_page_record(page, crawl_id, date)
                            for page in batch.to_pylist()
                        )
                    )
            yield pa.record_batch({"archive": [archive]})

    archives = _with_revisits(pages, min_revisit_bytes).mapInArrow(
        write_partition, "archive string"
    )
    archives.write.format("noop").mode("append").save()


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, url, payload, refers_to, refers_to_url)``, shuffling only digests to detect duplicates."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages.select("page_id", col("url").cast("string"), payload.alias("payload"))
    df = df.withColumn("digest", unhex(sha2("payload", 256)))
    by_digest = df.where(length("payload") >= min_bytes).groupBy("digest")
    by_digest = by_digest.agg(
        F.max(struct("page_id", "url")).alias("response"), count("*").alias("n")
    )
    responses = materialize(by_digest.where("n > 1").drop("n"))
    refers_to = when(
        col("page_id") < col("response.page_id"), col("response.page_id")
    ).alias("refers_to")
    df = skew_aware_join(df, responses, ["digest"], "page_id", "left")
    return df.select(
        "page_id",
        "url",
        "payload",
        refers_to,
        col("response.url").alias("refers_to_url"),
    )


def _read_range(archive: str, members: list[dict[str, int]]) -> Iterator[dict]:
    filesystem, path = warc_records.resolve_filesystem(archive)
    base_offset = members[0]["offset"]
    with filesystem.open_input_file(path) as stream:
        data = stream.read_at(
            members[-1]["offset"] + members[-1]["length"] - base_offset, base_offset
        )
    for member in members:
        start = member["offset"] - base_offset
        record = warc_records.parse_member(data[start : start + member["length"]])
        yield {"archive": archive, "offset": member["offset"], **record}


def _create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create the output directory and return its fully qualified URI. Raise if it exists and is not empty."""
    filesystem, path = hadoop_path(spark, output_dir)
    if filesystem.exists(path) and len(filesystem.listStatus(path)):
        raise SetupError(
            f"{output_dir} is not empty; archives are only written to a new folder."
        )
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toUri().toASCIIString()
