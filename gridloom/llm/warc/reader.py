"""Read committed WARC archives in parallel, both within and across files."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.llm.warc import records
from gridloom.sources import folders

INFLATE_CHUNK_BYTES = 2**13
BATCH_BYTES = 2**22
SPANS_PER_TASK = 8

PAGES_SCHEMA = (
    "page_id bigint, record_id string, record_type string, target_uri string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, file string, offset bigint"
)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the committed files under ``path`` with their shard, record count, size, SHA-256 and seek points."""
    return spark.read.json(
        f"{path.rstrip('/')}/{records.MANIFEST_DIR}",
        records.MANIFEST_SCHEMA,
        mode="FAILFAST",
    )


def _iter_gzip_members(compressed: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the start offset and decompressed bytes of each gzip member."""
    offset = 0
    while offset < len(compressed):
        start = offset
        decompressor = zlib.decompressobj(records.GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            chunk = compressed[offset : offset + INFLATE_CHUNK_BYTES]
            if not chunk:
                raise records.CorruptArchive("a file ends inside a record")
            parts.append(decompressor.decompress(chunk))
            offset += len(chunk) - len(decompressor.unused_data)
        yield start, b"".join(parts)


def _read_page_batches(
    archives_uri: str, name: str, start: int, stop: int
) -> Iterator[list[dict]]:
    """Yield the pages between two seek points of a file in batches of roughly ``BATCH_BYTES``."""
    file_system, archives_dir = FileSystem.from_uri(archives_uri)
    with file_system.open_input_file(f"{archives_dir}/{name}") as file:
        compressed = file.read_at(stop - start, start)
    if len(compressed) != stop - start:
        raise records.CorruptArchive(f"{name} is shorter than its manifest says")
    pages, buffered_bytes = [], 0
    for offset, record in _iter_gzip_members(memoryview(compressed)):
        if page := records.parse_page(record):
            pages.append(page | {"file": name, "offset": start + offset})
            buffered_bytes += len(record)
        if buffered_bytes >= BATCH_BYTES:
            yield pages
            pages, buffered_bytes = [], 0
    yield pages


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Return one ``PAGES_SCHEMA`` row per page in the manifest's files, plus ``payload`` if ``payloads`` is true.

    A revisit record has the size and digest of the payload it ``refers_to``, but no payload of its own. All lengths
    and digests are validated, and a corrupt file fails the job. Files not listed in the manifest are ignored.
    """
    archives_uri = folders.arrow_uri(
        spark, f"{path.rstrip('/')}/{records.ARCHIVES_DIR}"
    )
    schema = StructType.fromDDL(
        f"{PAGES_SCHEMA}, payload binary" if payloads else PAGES_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)
    span_expr = "(start, i) -> struct(start AS start, coalesce(get(seek_points, i + 1), bytes) AS stop)"
    spans_df = read_manifest(spark, path).selectExpr(
        "file AS name", f"inline(transform(seek_points, {span_expr}))"
    )

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (span for batch in batches for span in batch.to_pylist()):
            for pages in _read_page_batches(archives_uri, **span):
                yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    num_spans = spans_df.count()
    num_partitions = max(
        1,
        num_spans // SPANS_PER_TASK,
        min(num_spans, 2 * spark.sparkContext.defaultParallelism),
    )
    return spans_df.repartition(num_partitions).mapInArrow(read_spans, schema)
