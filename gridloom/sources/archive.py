"""Fetch a run's inputs from an archive, which consists of a catalogue and the GeoTIFF files it lists."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.config import RegridConfig
from gridloom.operators import audit, catalogue
from gridloom.operators.cells import UNIT_KEY
from gridloom.operators.rasters import CHUNK_BOX, READ_PADDING_M, with_pixel_windows
from gridloom.operators.routes import select_first_paths
from gridloom.sources import geotiff
from gridloom.sources.storage import Storage
from gridloom.workspace import materialise, make_scratch_path


@dataclass(frozen=True)
class FetchResult:
    """The result of :func:`fetch`.

    Attributes:
        entries: The normalised entries near the run's region, including unusable ones.
        served: One row per usable entry and chunk it covers, with the file's tags. If the entry is rejected
            as a source for the chunk, ``fault`` holds the stage, subject and reason.
        blocks: The decoded tiles in the chunks' read windows.
    """

    entries: DataFrame
    served: DataFrame
    blocks: DataFrame

    @property
    def sources(self) -> DataFrame:
        """The valid source rasters for each chunk and year."""
        return select_first_paths(self.served.where("fault IS NULL"))

    def faults(self) -> DataFrame:
        """Return skipped files and windows, and entries whose CRS does not match their file, with reasons."""
        return (
            self.served.where("fault IS NOT NULL")
            .selectExpr("fault.*", "1L AS occurrences")
            .distinct()
        )

    def rejects(self) -> DataFrame:
        """Return the union of the unusable entries and :meth:`faults`."""
        return audit.entry_rejects(self.entries).union(self.faults())

    def cut_off_units(self) -> DataFrame:
        """Return the chunks and years with an unreachable file, which may succeed on retry."""
        return (
            self.served.where("fault.reason = 'unreadable'")
            .select(*UNIT_KEY)
            .distinct()
        )

    def paths_by_unit(self) -> DataFrame:
        """Count the listed, missing and otherwise failed paths for each chunk and year."""
        path_statuses = self.served.groupBy(
            "chunk_ref", F.expr("smallint(year) AS year"), "path"
        ).agg(
            F.expr("bool_or(fault IS NULL) AS feeds"),
            F.expr("bool_or(reason <=> 'missing') AS missing"),
        )
        return path_statuses.groupBy(*UNIT_KEY).agg(
            F.expr("count(1) AS listed_paths"),
            F.expr("count_if(missing) AS missing_paths"),
            F.expr("count_if(NOT missing AND NOT feeds) AS failed_paths"),
        )


def _reject_struct_sql(stage: str, subject_sql: str, reason_sql: str) -> str:
    return f"named_struct('stage', '{stage}', 'subject', {subject_sql}, 'reason', {reason_sql})"


@dataclass(frozen=True)
class Archive:
    """The catalogue entries for a run, before any file is opened. See :class:`FetchResult` for the attributes."""

    entries: DataFrame
    served: DataFrame
    storage: Storage

    @classmethod
    def for_run(
        cls, index: DataFrame, storage: Storage, config: RegridConfig
    ) -> Archive:
        """Match catalogue entries to the chunks and years of a run."""
        entries = materialise(
            catalogue.find_run_entries(index, config.region, config.years)
        )
        return cls(
            entries,
            materialise(catalogue.join_entries_to_chunks(entries, config.region)),
            storage,
        )

    def restricted_to(self, units: DataFrame) -> Archive:
        """Return a copy filtered to the given distinct units, which are broadcast as there are at most 9,100 per year."""
        return replace(
            self, served=self.served.join(F.broadcast(units), UNIT_KEY, "left_semi")
        )

    def fetch(self, output_dir: str | None = None) -> FetchResult:
        """Read the listed files. See :func:`fetch` for details."""
        listing = self.served.groupBy("object_key").agg(
            F.expr("max(published_at) AS modified_at")
        )
        entries_with_tags = self.served.join(
            geotiff.read_tags(self.storage, listing, extended=True), "object_key"
        )
        crs_matches = "upper(crs) = 'EPSG:' || epsg"

        file_chunks = (
            entries_with_tags.where(crs_matches)
            .drop("entry_id", "published_at", "path", "crs", "year", "reason")
            .distinct()
        )
        tiles = geotiff.tiles_in(
            materialise(with_pixel_windows(file_chunks, CHUNK_BOX, READ_PADDING_M))
        )
        output_path = output_dir or make_scratch_path(
            entries_with_tags.sparkSession, "fetched"
        )
        blocks, failed_tiles = geotiff.decode(
            self.storage, tiles, output_path, extended=True
        )

        window_key = ["object_key", "chunk_ref"]
        failed_windows = (
            tiles.join(failed_tiles, geotiff.TILE_KEY)
            .groupBy(*window_key)
            .agg(F.expr("min(reason) AS spoilt_by"))
        )
        fault_sql = f"""CASE
            WHEN reason IS NOT NULL THEN {_reject_struct_sql("file", "object_key", "reason")}
            WHEN NOT {crs_matches} THEN {_reject_struct_sql("tile", "string(entry_id)", "'crs_mismatch'")}
            WHEN spoilt_by IS NOT NULL THEN {_reject_struct_sql("window", "object_key || '#' || chunk_ref", "spoilt_by")} END"""
        validated_entries = entries_with_tags.join(
            failed_windows, window_key, "left"
        ).withColumn("fault", F.expr(fault_sql))
        return FetchResult(self.entries, materialise(validated_entries), blocks)


def fetch(
    index: DataFrame,
    storage: Storage,
    config: RegridConfig,
    output_dir: str | None = None,
) -> FetchResult:
    """Read the tags of the files that cover a run's chunks, and the tiles in each chunk's padded window.

    A failed tile invalidates every window that contains it. The affected chunks skip the whole file, since a
    mosaic with a missing tile would be misleading; other chunks still use it. BigTIFF and Zstandard are supported.

    Args:
        index: The catalogue. The year is taken from the entry, not from the file name.
        storage: The storage that the catalogue's object keys refer to.
        config: The run configuration.
        output_dir: A new directory for the decoded tiles.
    """
    return Archive.for_run(index, storage, config).fetch(output_dir)
