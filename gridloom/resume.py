"""A regridding run that can be interrupted at any point and resumed.

A *unit* is a (chunk, year) pair covered by a stored entry. Units are written in batches called *waves*,
one partition per wave, and each wave is then committed to a ledger. A wave that was written but not
committed is overwritten on retry, while committed waves are never modified.

For an archive, any usable entry can define a unit, and each wave fetches only its own tiles. A unit with an
unreachable file is *deferred* to the next attempt, so an outage is never mistaken for an area with no data.
"""

from __future__ import annotations

import logging
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.config import DEFAULT_FORMAT, RegridConfig
from gridloom.kernels.shift_grid import ShiftGrid
from gridloom.operators.audit import entry_rejects
from gridloom.operators.cells import UNIT_KEY, summarise_units, unpack_bands
from gridloom.operators.regrid import Regridder
from gridloom.run import Rasters, as_configured, find_store_sources
from gridloom.sources.archive import Archive
from gridloom.sources.tables import BAND_ENCODING, SCHEMAS, read_parquet_if_exists
from gridloom.workspace import materialise, materialise_with_count, slots

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = "chunk_ref string, year smallint, status string, cell_count bigint, band_sum bigint, attempt int, wave int"
# A full unit takes about 30 seconds on one core, so an interruption loses about two minutes of work.
UNITS_PER_SLOT = 4


class ResumableRun:
    """A run that persists all state in the ``settings``, ``cells`` and ``ledger`` directories under its output path.

    A later attempt may add years. All other settings that affect the cells must match the first attempt,
    or the ledger would skip units that were completed with different settings. Archive runs write skipped
    inputs to the ``rejects`` directory, partitioned by wave; wave 0 holds the unusable entries.
    """

    def __init__(
        self,
        store: Rasters | Archive,
        config: RegridConfig,
        shift_grid: ShiftGrid | None = None,
    ):
        if config.table_name or not config.output_path:
            raise ValueError("a resumable run needs an output path and no table name")
        if config.table_format != DEFAULT_FORMAT or not config.coordinates:
            raise ValueError(
                f"a resumable run writes {DEFAULT_FORMAT} with coordinates"
            )
        self._store = store
        self._config = config
        self._shift_grid = shift_grid
        self._spark = (
            store.served if isinstance(store, Archive) else store.blocks
        ).sparkSession
        self._cells_path = f"{config.output_path}/cells"
        self._ledger_path = f"{config.output_path}/ledger"
        self._hold_to_first_settings(f"{config.output_path}/settings")

    def _hold_to_first_settings(self, path: str) -> None:
        settings = {
            "region": ",".join(map(str, self._config.region)),
            "resampling": self._config.resampling,
            "geometry": str(self._config.geometry),
            "shift_grid": self._shift_grid.digest if self._shift_grid else "none",
        }
        saved = read_parquet_if_exists(
            self._spark, path, ", ".join(f"{name} string" for name in settings)
        ).first()
        if saved is None:
            settings_df = self._spark.createDataFrame(pa.Table.from_pylist([settings]))
            settings_df.coalesce(1).write.mode("append").parquet(path)
        elif mismatches := [
            f"{name} was {saved[name]}"
            for name, value in settings.items()
            if saved[name] != value
        ]:
            raise ValueError(
                f"{self._config.output_path} was begun with other settings: {'; '.join(mismatches)}"
            )

    @cached_property
    def _sources(self) -> DataFrame:
        if isinstance(self._store, Archive):
            return self._store.served
        return materialise(find_store_sources(self._store, self._config))

    def _read_cells(self, path: str) -> DataFrame:
        geometry_fields = (
            ", geometry_wkb binary, srid int" if self._config.geometry else ""
        )
        return read_parquet_if_exists(
            self._spark, path, f"{SCHEMAS['grid_cells']}{geometry_fields}, wave int"
        )

    def cells(self) -> DataFrame:
        """Read the cells written so far, with their wave number."""
        return self._read_cells(self._cells_path)

    def ledger(self) -> DataFrame:
        """Read the ledger: one row per completed unit with its status, cell_count, band_sum, attempt and wave."""
        return read_parquet_if_exists(self._spark, self._ledger_path, LEDGER_SCHEMA)

    def pending_units(self) -> DataFrame:
        """Return the units that are not yet in the ledger, in processing order."""
        units = self._sources.selectExpr(
            "chunk_ref", "smallint(year) AS year"
        ).distinct()
        return units.join(self.ledger(), UNIT_KEY, "left_anti").orderBy(
            "year", "chunk_ref"
        )

    def _note_rejects(self, rejects: DataFrame, wave: int) -> None:
        rejects.write.mode("overwrite").parquet(
            f"{self._config.output_path}/rejects/wave={wave}"
        )

    def write(self, units: DataFrame, wave: int) -> DataFrame:
        """Overwrite a wave's partition with the cells of ``units``, and return the units that were not deferred.

        There are at most 9,100 units per year, so they are safe to broadcast.
        """
        if isinstance(self._store, Archive):
            fetch_result = self._store.restricted_to(units).fetch()
            self._note_rejects(fetch_result.faults(), wave)
            units = materialise(
                units.join(fetch_result.cut_off_units(), UNIT_KEY, "left_anti")
            )
            sources = fetch_result.sources
            blocks = fetch_result.blocks
        else:
            sources = self._sources
            blocks = self._store.blocks
        sources = sources.join(F.broadcast(units), UNIT_KEY, "left_semi")
        regridder = Regridder(
            sources, self._config.region, self._config.resampling, self._shift_grid
        )
        cells = unpack_bands(as_configured(regridder.cells(blocks), self._config))
        cells.write.options(**BAND_ENCODING).mode("overwrite").parquet(
            f"{self._cells_path}/wave={wave}"
        )
        return units

    def record(self, units: DataFrame, wave: int, attempt: int) -> None:
        """Commit a wave to the ledger, with totals read back from its output. Writing one file makes the commit atomic."""
        unit_totals = summarise_units(
            self._read_cells(f"{self._cells_path}/wave={wave}")
        )
        ledger_entries = units.join(unit_totals, UNIT_KEY, "left").selectExpr(
            *UNIT_KEY,
            "if(row_count IS NULL, 'empty', 'written') AS status",
            "coalesce(row_count, 0) AS cell_count",
            "coalesce(band_sum, 0) AS band_sum",
            f"{attempt} AS attempt",
            f"{wave} AS wave",
        )
        ledger_entries.repartition(1).write.mode("append").parquet(self._ledger_path)

    def finish(self, units_per_wave: int | None = None) -> int:
        """Attempt all pending units and return the number completed. An interruption loses at most one wave."""
        if units_per_wave is None:
            units_per_wave = UNITS_PER_SLOT * slots(self._spark)
        if units_per_wave < 1:
            raise ValueError("a wave needs at least one unit")
        last_entry = self.ledger().orderBy(F.desc("wave")).first()
        attempt, wave = (
            (last_entry.attempt + 1, last_entry.wave + 1) if last_entry else (1, 1)
        )
        if isinstance(self._store, Archive):
            self._note_rejects(entry_rejects(self._store.entries), 0)
        completed_count = 0
        deferred_count = 0
        wave_size = units_per_wave
        while wave_size == units_per_wave:
            # Skip deferred units: they are still pending and sort before all units not yet attempted.
            units, wave_size = materialise_with_count(
                self.pending_units().offset(deferred_count).limit(units_per_wave)
            )
            if not wave_size:
                break
            logger.info("attempt %d: wave %d has %d units", attempt, wave, wave_size)
            written_units = self.write(units, wave)
            # Uncommitted wave numbers are reused, so an interrupted wave never leaves orphaned output.
            if written_count := written_units.count():
                self.record(written_units, wave, attempt)
                wave += 1
            completed_count = completed_count + written_count
            deferred_count = deferred_count + wave_size - written_count
        if deferred_count:
            logger.warning(
                "%d units are still pending, as some of their files could not be reached",
                deferred_count,
            )
        return completed_count
