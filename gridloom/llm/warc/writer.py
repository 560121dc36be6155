"""A sharded WARC writer whose output is byte-for-byte deterministic for a given set of pages and layout.

Records are range-partitioned and sorted by URL and id. Each task writes one range, rolling over to a new file
at a compressed size limit. Each file is written to a temporary path unique to the task attempt and renamed on
completion, so retries are idempotent. The manifest is committed last and is the source of truth for readers.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.llm.frames import deduplicate_by_id, with_group_aggregates
from gridloom.llm.text import slice_batches, text_or_empty
from gridloom.llm.warc import records
from gridloom.llm.warc.reader import read_manifest
from gridloom.sources import folders
from gridloom.workspace import materialise, materialise_with_metrics, make_unique_name

HEADER_BYTES = 500
SORTED_URL_BYTES = 128
SAMPLES_PER_SHARD = 16
MAX_SHARDS = 20_000


@dataclass(frozen=True)
class WarcLayout:
    """Settings that control how pages are sharded and written to files.

    Attributes:
        file_bytes: Maximum compressed file size. Only a file containing a single page can exceed it.
        shard_bytes: Target uncompressed bytes per task, subject to a limit of ``MAX_SHARDS`` tasks.
        fewest_shards: Approximate minimum number of shards, even for small inputs.
        seek_bytes: Interval between the record offsets in the manifest, at which readers can split a file.
        least_revisit_bytes: Minimum payload size for deduplication.
        date: Capture time of all records. Configured rather than read from the clock, for reproducibility.
        gzip_level: Compression level, from 1 (fastest) to 9.
    """

    file_bytes: int = 10**9
    shard_bytes: int = 4 * 10**9
    fewest_shards: int = 24
    seek_bytes: int = 2**24
    least_revisit_bytes: int = 0
    date: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    gzip_level: int = 6

    @property
    def warc_date(self) -> str:
        """The capture time formatted in UTC. A naive datetime is assumed to be in UTC already."""
        return f"{self.date.astimezone(UTC) if self.date.tzinfo else self.date:%Y-%m-%dT%H:%M:%SZ}"


def _sort_key() -> Column:
    """Build a binary sort key from the URL prefix and page id, so that a single URL can span shards."""
    sortable_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    url_prefix = F.substring(text_or_empty("url").cast("binary"), 1, SORTED_URL_BYTES)
    return F.concat(url_prefix, F.lit(b"\0"), F.unhex(sortable_id))


def _compute_range_bounds(
    index: DataFrame, total_bytes: int, layout: WarcLayout
) -> list[bytes]:
    """Return the sort keys that split the pages into ranges of roughly equal size in bytes.

    Spark's range sampling depends on the input partitioning. Here pages are sampled by a hash of their id,
    with probability proportional to their size, so the bounds are deterministic.
    """
    num_shards = min(
        max(layout.fewest_shards, -(-total_bytes // layout.shard_bytes)), MAX_SHARDS
    )
    sample_interval = max(1, total_bytes // (num_shards * SAMPLES_PER_SHARD))
    sampled = index.where(
        F.pmod(F.xxhash64("page_id"), F.lit(sample_interval))
        < F.col("length") + HEADER_BYTES
    )
    keys = sorted(bytes(key) for (key,) in sampled.select(_sort_key()).collect())
    return sorted(
        {
            keys[len(keys) * shard // num_shards]
            for shard in range(1, num_shards)
            if keys
        }
    )


def _iter_shard_members(
    pages: Iterable[dict], shard: int, layout: WarcLayout
) -> Iterator[tuple[str, int | None, bytes]]:
    """Yield the file name, page id and gzip member for each record in a shard."""
    date = layout.warc_date
    file_count = 0
    file_size = 0
    file_name = None
    for page in pages:
        build_record = (
            records.revisit_record if page["original"] else records.response_record
        )
        member = zlib.compress(
            build_record(page, date), layout.gzip_level, records.GZIP_WBITS
        )
        if file_name is None or file_size + len(member) > layout.file_bytes:
            file_name = f"pages-{shard:05d}-{file_count:05d}.warc.gz"
            warcinfo = zlib.compress(
                records.build_warcinfo_record(file_name, date),
                layout.gzip_level,
                records.GZIP_WBITS,
            )
            file_count = file_count + 1
            file_size = len(warcinfo)
            yield file_name, None, warcinfo
        file_size += len(member)
        yield file_name, page["page_id"], member


def _write_file(
    folder_uri: str,
    file_name: str,
    members: Iterable[tuple[str, int | None, bytes]],
    seek_bytes: int,
) -> dict:
    """Write one file to a temporary path, rename it into place and return its manifest entry."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}.open"
    entry = {"file": file_name, "records": 0, "bytes": 0, "seek_points": [0]}
    digest = hashlib.sha256()
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for _, page_id, member in members:
            if entry["bytes"] - entry["seek_points"][-1] >= seek_bytes:
                entry["seek_points"].append(entry["bytes"])
            stream.write(member)
            digest.update(member)
            entry["bytes"] += len(member)
            if page_id is not None:
                entry.setdefault("first_page_id", page_id)
                entry.update(records=entry["records"] + 1, last_page_id=page_id)
    file_system.move(temp_path, f"{folder}/{file_name}")
    return entry | {"sha256": digest.hexdigest()}


def _write_shards(
    df: DataFrame, bounds: list[bytes], folder_uri: str, layout: WarcLayout
) -> DataFrame:
    broadcast_bounds = df.sparkSession.sparkContext.broadcast(bounds)
    schema = to_arrow_schema(StructType.fromDDL(records.MANIFEST_SCHEMA))

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(broadcast_bounds.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        pages = (
            next(page_rows)
            for _, page_rows in groupby(sorted_rows, itemgetter("page_id"))
        )
        for shard, shard_pages in groupby(pages, itemgetter("shard")):
            for file_name, members in groupby(
                _iter_shard_members(shard_pages, shard, layout), itemgetter(0)
            ):
                entry = _write_file(folder_uri, file_name, members, layout.seek_bytes)
                yield pa.RecordBatch.from_pylist([entry | {"shard": shard}], schema)

    sharded = df.withColumn("shard", assign_shard(_sort_key())).repartitionById(
        len(bounds) + 1, "shard"
    )
    ordered = sharded.sortWithinPartitions(
        "shard", _sort_key(), F.col("original").isNull()
    )
    return ordered.mapInArrow(write_partition, records.MANIFEST_SCHEMA)


def write_warc(
    pages: DataFrame, folder: str, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the manifest, with one row per file.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads, the page with the lowest
    id is a ``response`` record and the rest are ``revisit`` records. A missing URL defaults to ``urn:page:``
    plus the id. Rows are deduplicated by id, null ids are dropped, and other columns are ignored. Empty input
    gives an empty manifest. A folder that already has a manifest is rejected; a failed run can be retried in place.

    Payloads are shuffled once. Revisit metadata goes through the same shuffle as narrow rows, each sorted
    immediately before the page row it replaces.
    """
    spark = pages.sparkSession
    folder = folder.rstrip("/")
    if records.MANIFEST_DIR in folders.list_entry_names(spark, folder):
        raise FileExistsError(f"{folder} already holds committed archives")
    pages = deduplicate_by_id(
        pages.selectExpr("bigint(page_id) AS page_id", "url", "html"), "page_id", "html"
    )
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    # WARC records store SHA-1, but it has known collisions, so deduplicate on SHA-256.
    digest_exprs = (
        "unhex(sha1(payload)) AS sha1",
        "unhex(sha2(payload, 256)) AS sha256",
    )
    index = pages.selectExpr(
        "page_id", "url", "bigint(length(payload)) AS length", *digest_exprs
    )
    index, metrics = materialise_with_metrics(
        index, size=f"sum(length + {HEADER_BYTES})"
    )

    dedup_candidates = index.where(F.col("length") >= layout.least_revisit_bytes)
    with_original = with_group_aggregates(
        dedup_candidates,
        ["sha256"],
        "page_id",
        original=F.min(F.struct("page_id", "url")),
    )
    revisits = with_original.where("page_id != original.page_id").select(
        "page_id", "url", "length", "sha1", "original"
    )

    folders.create(spark, f"{folder}/{records.ARCHIVES_DIR}")
    manifest = _write_shards(
        pages.unionByName(revisits, allowMissingColumns=True),
        _compute_range_bounds(index, metrics["size"] or 0, layout),
        folders.arrow_uri(spark, f"{folder}/{records.ARCHIVES_DIR}"),
        layout,
    )
    staging_path = f"{folder}/{make_unique_name('.manifest')}"
    materialise(manifest).repartitionByRange("file").sortWithinPartitions(
        "file"
    ).write.json(staging_path)
    folders.move(spark, staging_path, f"{folder}/{records.MANIFEST_DIR}")
    return read_manifest(spark, folder)
