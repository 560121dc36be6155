"""A cell table stored as files in a directory and optionally registered in the catalog.

Input rows have packed bands, which are stored and read back as the 64 columns a00 to a63. Regardless of size,
the table is partitioned by year and 100 km square. Cell references are prefixed with their square's letters, so
the squares' reference ranges never overlap. Updates rewrite only the affected partitions using Spark's
dynamic partition overwrite, which replaces them once all new files are written.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from gridloom.config import DEFAULT_FORMAT
from gridloom.constants import CHUNK_M
from gridloom.functions.grid import GRID_LETTERS_SQL, parent_ref
from gridloom.operators.cells import CELL_KEY, pack_bands, unpack_bands
from gridloom.operators.joins import is_one_of
from gridloom.sources import folders
from gridloom.sources.tables import BAND_ENCODING
from gridloom.workspace import slots

SQUARE_COLUMN = "square_100km"
PARTITION_COLUMNS = ("year", SQUARE_COLUMN)
TARGET_FILE_BYTES = 128 * 2**20
# Plain file formats, whose partitions must be registered in the catalog explicitly.
PLAIN_FORMATS = ("avro", "orc", "parquet")

CombineFunction = Callable[[DataFrame, DataFrame], DataFrame]


def filter_by_chunks(cells: DataFrame, chunk_refs: Collection[str]) -> DataFrame:
    """Filter cells to the given chunks (at most 9,100), with partition pruning if the partition column is present."""
    if SQUARE_COLUMN in cells.columns:
        cells = cells.where(is_one_of(SQUARE_COLUMN, {ref[:2] for ref in chunk_refs}))
    return cells.where(is_one_of("chunk_ref", chunk_refs))


def _overwrite_units(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace the existing rows for each chunk and year in ``fresh``. At most 9,100 chunks per year are broadcast."""
    unit_key = F.struct(parent_ref("bng_ref", CHUNK_M).alias("chunk"), "year")
    replaced_units = F.broadcast(fresh.select(unit_key.alias("swapped")).distinct())
    return existing.join(
        replaced_units, unit_key == F.col("swapped"), "left_anti"
    ).unionByName(fresh)


class CellTable:
    """A cell table identified by a catalog ``name``, a directory ``path`` or both, in any format Spark supports."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        name: str | None = None,
        table_format: str = DEFAULT_FORMAT,
    ):
        if not (path or name):
            raise ValueError("a cell table needs a name or a path")
        self.spark = spark
        self.path = path
        self.name = name
        self.format = table_format
        self._schema, self._named_only = None, not path
        if name and spark.catalog.tableExists(name):
            self._describe()
        elif not name and self.format in PLAIN_FORMATS:
            self._require_layout(
                all(
                    f"/{SQUARE_COLUMN}=" in file
                    for file in folders.list_data_files(spark, path)
                )
            )

    @classmethod
    def create(cls, cells: DataFrame, path: str) -> CellTable:
        """Create a table from rows in any order."""
        table = cls(cells.sparkSession, path)
        table._save(table._gathered(cells), "errorifexists")
        return table

    def _require_layout(self, is_partitioned: bool) -> None:
        if not is_partitioned:
            raise ValueError(
                f"{self.name or self.path} is not partitioned by {PARTITION_COLUMNS}; copy it to a new table"
            )

    def _describe(self) -> None:
        describe_rows = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        metadata = {row.col_name: row.data_type for row in describe_rows}
        self.path, self.format = metadata["Location"], metadata["Provider"].lower()
        self._require_layout(SQUARE_COLUMN in metadata)

    def exists(self) -> bool:
        """Return whether the table is in the catalog or, for a path-based table, has any data files."""
        if self.name:
            return self.spark.catalog.tableExists(self.name)
        return bool(folders.list_data_files(self.spark, self.path))

    def _stored(self) -> DataFrame:
        return (
            self.spark.table(self.name)
            if self.name
            else self.spark.read.load(self.path, self.format, self._schema)
        )

    @staticmethod
    def _rows(stored_cells: DataFrame) -> DataFrame:
        return stored_cells.selectExpr(
            "bng_ref",
            "smallint(year) AS year",
            f"* EXCEPT (bng_ref, year, {SQUARE_COLUMN})",
        )

    def read(self) -> DataFrame:
        """Read all rows, with bng_ref, year and the 64 bands as the leading columns."""
        return self._rows(self._stored())

    def _read_partitions_of(self, cells: DataFrame) -> DataFrame:
        """Read only the partitions that ``cells`` belong to. The grid has at most 91 partitions per year."""
        partition_keys = [
            row[0]
            for row in cells.selectExpr(f"concat(year, {GRID_LETTERS_SQL})")
            .distinct()
            .collect()
        ]
        return self._rows(
            self._stored().where(
                is_one_of(f"concat(year, {SQUARE_COLUMN})", partition_keys)
            )
        )

    @staticmethod
    def _gathered(cells: DataFrame) -> DataFrame:
        """Rebalance by the partition columns so tasks do not each write to every partition. Spark splits skewed ones."""
        return cells.withColumn(SQUARE_COLUMN, F.expr(GRID_LETTERS_SQL)).hint(
            "rebalance", *PARTITION_COLUMNS
        )

    def _writer(self, cells: DataFrame) -> DataFrameWriter:
        cells_with_square = cells.withColumn(SQUARE_COLUMN, F.expr(GRID_LETTERS_SQL))
        output_cells = unpack_bands(
            cells_with_square.sortWithinPartitions(*PARTITION_COLUMNS, "bng_ref")
        )
        self._schema = output_cells.schema
        return (
            output_cells.write.format(self.format)
            .options(**BAND_ENCODING)
            .partitionBy(*PARTITION_COLUMNS)
        )

    def _save(self, cells: DataFrame, mode: str, **options: str) -> None:
        """Write to the table path. If that leaves no data files, add an empty placeholder to preserve the schema."""
        self._writer(cells).save(self.path, mode=mode, **options)
        if not self.name and self.format in PLAIN_FORMATS and not self.exists():
            placeholder = unpack_bands(cells).drop(*PARTITION_COLUMNS).limit(0)
            placeholder.write.save(
                f"{self.path}/year=0/{SQUARE_COLUMN}=none", self.format
            )

    def append(self, cells: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        if not self.name:
            self._save(cells, "append")
        elif self.path:
            self._writer(cells).saveAsTable(self.name, mode="append", path=self.path)
        else:
            self._writer(cells).saveAsTable(self.name, mode="append")
            self._describe()

    def _overwrite_partitions(self, cells: DataFrame) -> None:
        self._save(cells, "overwrite", partitionOverwriteMode="dynamic")
        if self.name and self.format in PLAIN_FORMATS:
            self.spark.catalog.recoverPartitions(self.name)

    def replace_chunks(self, cells: DataFrame) -> None:
        """Replace all rows for each chunk and year present in ``cells``, using :meth:`merge`."""
        if self.exists():
            self.merge(cells, _overwrite_units)
        else:
            self.append(cells)

    def merge(self, changes: DataFrame, combine: CombineFunction) -> None:
        """Overwrite the partitions affected by ``changes`` with ``combine(existing, changes)``.

        ``changes`` is evaluated more than once, so it should be persisted or materialised.
        """
        existing = pack_bands(self._read_partitions_of(changes))
        self._overwrite_partitions(
            self._gathered(
                combine(existing, changes.drop(SQUARE_COLUMN)).select(*existing.columns)
            )
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the table into a few files, range-partitioned by year and bng_ref, and refresh its statistics.

        This enables data skipping for filters on either column. A row's position in the scan is the
        tiebreaker, so even duplicates of a single cell can be spread over several ranges.
        """
        cells = self.read()
        files = cells.inputFiles()
        excess_file_count = len(files) - len({file.rsplit("/", 1)[0] for file in files})
        partitions_by_size = (
            folders.get_size_bytes(self.spark, self.path) // target_file_bytes + 1
        )
        partition_count = max(
            partitions_by_size, min(slots(self.spark), excess_file_count // 4)
        )
        packed_cells = pack_bands(
            cells.withColumn("tie", F.monotonically_increasing_id())
        )
        self._overwrite_partitions(
            packed_cells.repartitionByRange(
                partition_count, *reversed(CELL_KEY), "tie"
            ).drop("tie")
        )
        if self.name:
            self.spark.sql(
                "ANALYZE TABLE IDENTIFIER(:name) COMPUTE STATISTICS",
                {"name": self.name},
            )

    def note(self, suffix: str, df: DataFrame) -> None:
        """Append to the sidecar table at this table's name or path plus ``suffix``."""
        writer = df.write.format(self.format).mode("append")
        if self._named_only:
            name = self.name.removesuffix("`")
            closing_quote = "`" * self.name.endswith("`")
            writer.saveAsTable(f"{name}{suffix}{closing_quote}")
        else:
            writer.save(self.path.rstrip("/") + suffix)
