"""A deterministic, sharded WARC writer and its reader.

Pages are range-partitioned by URL and id. Each range is one shard, which a task writes as a series
of files of bounded compressed size. Files and the manifest are written to temporary paths and
renamed once complete. Task retries write identical bytes, and readers only open files listed in the
manifest, so neither a lost executor nor a failed run leaves a corrupt archive.

Each revisit is flagged by a marker row that sorts immediately before the page. Payloads are
therefore never joined, and are shuffled once regardless of the number of revisits.

Executors access the folder through PyArrow, so it must be a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    isnull,
    left,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from assayer.execution import repartition_by_keys, stage
from assayer.functions.columns import let
from assayer.llm.batches import Batches, batches_to_rows, slice_batches
from assayer.llm.corpus import map_to_rows, with_group_aggregates
from assayer.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from assayer.storage import files

MANIFEST = "manifest"

_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string"
_RECORD_SCHEMA = (
    "file string, page_id bigint, url string, record_type string, record_id string, "
    "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)
_BOUNDS_SCHEMA = "array<struct<url: string, page_id: bigint, hash: bigint>>"
_HEADER_BYTES = 500
_KEY_CHARS = 128
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class Layout:
    """Shard and file size settings for an archive, and the ``date`` of its records.

    A shard holds about ``shard_bytes`` of pages, or more if needed to stay within ``max_shards``.
    Files roll over before exceeding ``max_file_bytes``, unless a single record is larger.
    """

    shard_bytes: int = 32 << 20
    max_shards: int = 16_384
    max_file_bytes: int = 1_000_000_000
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, folder: str, layout: Layout = Layout(), min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per row, with UTF-8 encoded ``html`` as payload, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    the response record and the others get revisit records. Null html becomes an empty payload, null
    ids sort first, and a page without a URL gets a URN. Duplicate rows become revisits like any
    other page. Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder
    already contains an archive.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    page_id = col("page_id").cast("bigint").alias("page_id")
    captures = pages.select(
        struct(page_id, "url", xxhash64("url", "html").alias("hash")).alias("page"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    page_index = stage(
        captures.selectExpr(
            "page", "length(payload) AS size", "sha2(payload, 256) AS digest"
        )
    )
    originals = with_group_aggregates(
        page_index.filter(col("size") >= min_revisit_bytes),
        ["digest"],
        ["page"],
        original=F.max("page"),
    )
    revisit_markers = (
        originals.filter("page != original").select("page", "original").distinct()
    )
    bounds = _compute_range_bounds(page_index, layout)
    sorted_df = (
        captures.unionByName(
            revisit_markers.withColumn("payload", lit(b"")), allowMissingColumns=True
        )
        .select(_shard_number(bounds).alias("shard"), "page", "original", "payload")
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", _range_key(), "page", isnull("original"))
    )

    def write_partition(batches: Batches) -> Iterator[tuple]:
        for shard_id, rows in groupby(
            batches_to_rows(slice_batches(batches, "payload")), itemgetter(0)
        ):
            yield from _write_shard(
                folder, shard_id, _records(rows, layout, min_revisit_bytes), layout
            )

    temp_path = f"{folder}/{MANIFEST}.{uuid.uuid4().hex}.open"
    map_to_rows(sorted_df, write_partition, _MANIFEST_SCHEMA).write.json(temp_path)
    files.rename(spark, temp_path, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file``, ``records``, ``bytes`` and ``sha256`` for each file of a complete archive."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every page record along with its source ``file``, failing on any digest mismatch."""
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Iterator[tuple]:
        for file_name, _, _, expected_sha256 in batches_to_rows(batches):
            file_system, path = files.resolve_path_on_executor(f"{folder}/{file_name}")
            with file_system.open_input_stream(path, compression=None) as stream:
                reader = _ChecksumReader(stream)
                for record in read_records(gzip.GzipFile(mode="rb", fileobj=reader)):
                    yield file_name, *record
            if reader.checksum.hexdigest() != expected_sha256:
                raise CorruptArchiveError(
                    f"{file_name} is not the file that the manifest lists"
                )

    return map_to_rows(
        repartition_by_keys(read_manifest(spark, folder), "file"),
        read_partition,
        _RECORD_SCHEMA,
    )


class _ChecksumReader:
    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.checksum.update(data)
        return data


def _range_key() -> Column:
    """Build the range partitioning key. The URL is truncated to keep the range bounds small."""
    return struct(
        left(coalesce("page.url", lit("")), lit(_KEY_CHARS)).alias("url"),
        coalesce("page.page_id", lit(-(1 << 63))).alias("page_id"),
        "page.hash",
    )


def _compute_range_bounds(page_index: DataFrame, layout: Layout) -> list[tuple]:
    """Compute the boundary keys that split the pages into ranges of roughly equal byte size.

    Spark's range partitioner samples randomly. Here pages are sampled by hash, with probability
    proportional to their size, so the bounds are deterministic across runs.
    """
    record_bytes = col("size") + _HEADER_BYTES
    total_bytes = page_index.agg(F.sum(record_bytes)).first()[0] or 0
    num_shards = min(total_bytes // layout.shard_bytes + 1, layout.max_shards)
    sample_interval = total_bytes // (num_shards * _SAMPLES_PER_SHARD) + 1
    sample = page_index.filter(
        pmod(xxhash64("page"), lit(sample_interval)) < record_bytes
    )
    keys = sorted(
        tuple(key) for (key,) in sample.select(_range_key()).distinct().collect()
    )
    return (
        sorted({keys[len(keys) * i // num_shards] for i in range(1, num_shards)})
        if keys
        else []
    )


def _shard_number(bounds: list[tuple]) -> Column:
    """Find a page's shard id by binary search: the number of bounds at or below its key."""
    bound_dicts = [
        {"url": url, "page_id": page_id, "hash": page_hash}
        for url, page_id, page_hash in bounds
    ]
    bounds_array = from_json(lit(json.dumps(bound_dicts)), _BOUNDS_SCHEMA)
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def binary_search(key: Column) -> Column:
        def advance(pos: Column, step: Column) -> Column:
            return when(get(bounds_array, pos + step - 1) <= key, pos + step).otherwise(
                pos
            )

        return aggregate(steps, lit(0), advance)

    return let(_range_key(), binary_search)


def _records(
    rows: Iterable[tuple], layout: Layout, min_revisit_bytes: int
) -> Iterator[bytes]:
    """Serialize sorted rows as records. A page's revisit marker, if any, must precede its rows."""
    for page, page_rows in groupby(rows, lambda row: Capture(**row[1])):
        refers_to, copy_indices = None, count()
        for _, _, original, payload in page_rows:
            if original:
                refers_to = Capture(**original)
                continue
            yield build_page_record(
                page, payload, layout.date, refers_to, next(copy_indices)
            )
            if not refers_to and len(payload) >= min_revisit_bytes:
                refers_to = page


def _write_shard(
    folder: str, shard_id: int, records: Iterator[bytes], layout: Layout
) -> Iterator[tuple]:
    """Write compressed records to size-limited files and yield a manifest row for each file."""
    file_system, root = files.resolve_path_on_executor(folder)
    file_system.create_dir(root)
    file_numbers = count()
    record = next(records, None)
    while record:
        file_name = f"pages-{shard_id:05d}-{next(file_numbers):05d}.warc.gz"
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = build_warcinfo_record(file_name, layout.date, record)
        checksum = hashlib.sha256(warcinfo)
        num_records = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            size = stream.write(warcinfo)
            while record and (
                not num_records or size + len(record) <= layout.max_file_bytes
            ):
                size += stream.write(record)
                checksum.update(record)
                num_records, record = num_records + 1, next(records, None)
        file_system.move(temp_path, f"{root}/{file_name}")
        yield file_name, num_records, size, checksum.hexdigest()
