"""End-to-end runs: CLI usage, file inputs, shift grids, and resuming after an interruption."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridloom import (
    RasterStore,
    RegridConfig,
    ResumableRun,
    cli,
    current_rows,
    pack_bands,
    regrid,
    run_regrid,
)
from gridloom.config import CENTRAL_LONDON, LONDON
from gridloom.kernels.shift_grid import UNSHIFTED_PROJECTION, ShiftGrid
from gridloom.sources.shift_grid import read_shift_grid
from gridloom.workspace import materialise, make_unique_name
from tests.support import geodesy, odd_tables, tiff_files
from tests.support.compare import assert_rows, collect_rows
from tests.support.dataset import YEARS, Dataset, group_by_key

LONDON_ARGS = ["--bounds", "520830,170402,542137,187507", "--years", "2024,2025"]


def assert_cells(packed_df, expected):
    assert_rows(
        packed_df.select("year", "easting", "northing", "bands"),
        [(*cell, bands) for cell, bands in expected],
    )


def get_london_cells(data):
    return [
        ((year, x, y), bands)
        for (year, x, y), bands in data.regridded.items()
        if year >= 2024 and 520_000 <= x < 550_000 and 170_000 <= y < 190_000
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["regrid", "--years", "2024", "--data-dir", "in", "--table-name", "cells"],
        ["regrid", *LONDON_ARGS, "--data-dir", "in"],
        ["regrid", *LONDON_ARGS, "--table-name", "cells"],
        ["regrid", *LONDON_ARGS, "--catalogue", "in", "--table-name", "cells"],
        [
            "regrid",
            *LONDON_ARGS,
            "--data-dir",
            "in",
            "--table-name",
            "cells",
            "--resumable",
        ],
        [
            "regrid",
            *LONDON_ARGS,
            "--data-dir",
            "in",
            "--table-name",
            "cells",
            "--resampling",
            "lanczos",
        ],
        [
            "regrid",
            "--bounds",
            "9,9,1,1",
            "--years",
            "2024",
            "--data-dir",
            "in",
            "--table-name",
            "cells",
        ],
        ["job", "no_such_job", "--data-dir", "in"],
    ],
)
def test_cli_exits_on_invalid_arguments_before_using_spark(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments, spark=object())
    assert exc_info.value.code == 2


def test_cli_runs_job_by_name(spark, odd, tmp_path):
    cli.main(
        [
            "job",
            "cells_geometry",
            "--data-dir",
            odd.folder,
            "--output-path",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        {cell[1:] for cell in odd.current}
    )


def test_replace_mode_removes_duplicates_from_repeated_appends(spark, odd):
    table_name = make_unique_name("cells")
    arguments = [
        "regrid",
        *LONDON_ARGS,
        "--data-dir",
        odd.folder,
        "--table-name",
        table_name,
    ]
    cli.main(arguments, spark)
    cli.main(arguments, spark)
    assert spark.table(table_name).count() == 2 * len(get_london_cells(odd))
    assert_cells(current_rows(spark.table(table_name)), get_london_cells(odd))

    cli.main([*arguments, "--mode", "replace"], spark)
    cli.main(["compact", "--table-name", table_name], spark)
    assert_cells(pack_bands(spark.table(table_name)), get_london_cells(odd))
    assert spark.table(f"{table_name}_rejects").select("run_at").distinct().count() == 3


def test_run_without_cells_writes_empty_table_with_schema(spark, odd, tmp_path):
    run_regrid(
        RasterStore.read(spark, odd.folder),
        RegridConfig([1999], output_path=f"{tmp_path}/cells"),
    )
    output_df = spark.read.parquet(f"{tmp_path}/cells")
    assert output_df.isEmpty() and {
        ("a63", "tinyint"),
        ("geometry_wkb", "binary"),
    } < set(output_df.dtypes)


def test_smaller_chunk_size_limits_output_extent(spark, odd):
    config = RegridConfig([2024], (529_990, 179_990, 530_000, 180_000), chunk_size=1000)
    expected = [
        (cell, bands)
        for cell, bands in get_london_cells(odd)
        if cell[1] < 530_000 and cell[2] < 180_000
    ]
    assert_cells(regrid(RasterStore.read(spark, odd.folder), config), expected)


def test_regrids_files_from_stac_catalogue_without_input_tables(spark, tmp_path):
    image = odd_tables.make_image(
        (550_000, 185_000), 32631, (20, 200), np.random.default_rng(1)
    )
    tables = odd_tables.RasterTablesBuilder()
    tables.add("2024/held.tif", image, 2024)
    tables.enter("2024/lost.tif", image, 2024)
    items = [
        {
            "geometry": entry["geometry_wkb"],
            "bbox": entry["bbox"],
            "datetime": odd_tables.timestamp_at_day(-500),
            "proj:epsg": entry["proj_epsg"],
            "assets": {"data": {"type": "image/tiff", "href": entry["path"]}},
        }
        for entry in tables.index
    ]
    pq.write_table(pa.Table.from_pylist(items), tmp_path / "items.parquet")
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024/held.tif").write_bytes(
        tiff_files.write(image, by_band=True, big=True)
    )

    path_args = [
        "--catalogue",
        f"{tmp_path}/items.parquet",
        "--files",
        str(tmp_path),
        "--output-path",
        f"{tmp_path}/out",
    ]
    cli.main(["regrid", *LONDON_ARGS, *path_args], spark)
    expected = get_london_cells(
        Dataset(odd_tables.write_tables(tmp_path, **tables.as_dict()))
    )
    assert_cells(pack_bands(spark.read.parquet(f"{tmp_path}/out")), expected)

    cli.main(
        ["regrid", *LONDON_ARGS, *path_args[:-1], f"{tmp_path}/waves", "--resumable"],
        spark,
    )
    assert_cells(pack_bands(spark.read.parquet(f"{tmp_path}/waves/cells")), expected)


def test_shift_grid_offsets_only_covered_cells(spark, odd, tmp_path):
    # Synthetic shift grid: offset central London 20 m east and 10 m south of its Helmert position.
    lines = ["node,x,y,east_shift,north_shift"]
    for x in range(531_000, 535_000, 1000):
        for y in range(180_000, 184_000, 1000):
            easting, northing = geodesy.transform(
                *map(float, UNSHIFTED_PROJECTION.unproject(x, y)), 4326, 27700
            )
            lines.append(f"{len(lines)},{x},{y},{easting - x + 20},{northing - y - 10}")
    (tmp_path / "shifts.csv").write_text("\n".join(lines))

    shift_grid = read_shift_grid(spark, f"{tmp_path}/shifts.csv")
    cells_df = regrid(
        RasterStore.read(spark, odd.folder),
        RegridConfig([2024, 2025], LONDON),
        shift_grid,
    )
    expected = [
        ((year, x + 20, y - 10) if 532_000 < x < 533_000 else (year, x, y), bands)
        for (year, x, y), bands in get_london_cells(odd)
    ]
    assert_cells(cells_df, expected)


def test_interrupted_run_resumes_without_rewriting_recorded_units(spark, odd, tmp_path):
    def make_run():
        return ResumableRun(
            RasterStore.read(spark, odd.folder),
            RegridConfig(YEARS, output_path=str(tmp_path)),
        )

    interrupted_run = make_run()
    first_wave_df = materialise(interrupted_run.pending_units().limit(5))
    interrupted_run.write(first_wave_df, wave=1)
    interrupted_run.record(first_wave_df, wave=1, attempt=1)
    recorded_files = set(interrupted_run.cells().inputFiles())
    interrupted_run.write(
        interrupted_run.pending_units().where("chunk_ref = 'TQ38'"), wave=2
    )

    covered_chunk_years = {
        (chunk, entry.year)
        for entry in odd.entries
        if entry.stored
        for chunk in entry.chunks
    }
    units = [
        (geodesy.grid_ref(*chunk, 1), year)
        for chunk, year in covered_chunk_years
        if year in YEARS
    ]
    assert make_run().finish(units_per_wave=len(units) - 8) == len(units) - 5
    assert make_run().finish() == 0

    assert_cells(pack_bands(interrupted_run.cells()), odd.regridded.items())
    assert recorded_files and recorded_files < set(interrupted_run.cells().inputFiles())
    band_sums = group_by_key(
        ((geodesy.grid_ref(x, y, 1), year), bands.sum())
        for (year, x, y), bands in odd.regridded.items()
    )
    expected = [
        (*unit, "written", len(band_sums[unit]), sum(band_sums[unit]))
        for unit in band_sums
    ]
    expected += [(*unit, "empty", 0, 0) for unit in units if unit not in band_sums]
    assert_rows(interrupted_run.ledger().drop("attempt", "wave"), expected)
    assert set(collect_rows(interrupted_run.ledger().select("attempt", "wave"))) == {
        (1, 1),
        (2, 2),
        (2, 3),
    }


def test_resume_rejects_incompatible_settings(spark, odd, tmp_path):
    store = RasterStore.read(spark, odd.folder)
    config = RegridConfig([2025], CENTRAL_LONDON, output_path=str(tmp_path))
    corner_config = replace(
        config, bounds=(539_000, 189_000, 540_000, 190_000), chunk_size=1000
    )
    assert ResumableRun(store, corner_config).finish() == 1
    incompatible_configs = {
        "region": config,
        "resampling": replace(corner_config, resampling="cubic"),
        "geometry": replace(corner_config, geometry=False),
    }
    for setting, changed_config in incompatible_configs.items():
        with pytest.raises(ValueError, match=f"other settings: {setting} was"):
            ResumableRun(store, changed_config)
    with pytest.raises(ValueError, match="shift_grid was none"):
        ResumableRun(store, corner_config, ShiftGrid(*np.full((4, 1), 1000.0)))
    assert ResumableRun(
        store, replace(corner_config, years=[2024, 2025])
    ).pending_units().collect() == [("TQ38", 2024)]


@pytest.mark.parametrize(("sound_blocks", "most_logged"), [(1, 100), (1, 1), (0, 100)])
def test_deliveries_with_invalid_length_are_written_to_rejects(
    spark, tmp_path, monkeypatch, sound_blocks, most_logged
):
    monkeypatch.setattr(
        "gridloom.operators.rasters.MOST_LOGGED_DELIVERIES", most_logged
    )
    tables = odd_tables.RasterTablesBuilder()
    tables.add(
        "a",
        odd_tables.make_image(
            odd_tables.LONDON, 32630, (8, 16), np.random.default_rng(0)
        ),
        2025,
    )
    del tables.blocks[sound_blocks:]
    for pixels, fetched_day in [(b"cut", 1), (b"cut", 1), (None, 2)]:
        tables.deliver("a", 0, 1, pixels, odd_tables.timestamp_at_day(fetched_day))
    store = RasterStore.read(
        spark, odd_tables.write_tables(tmp_path, **tables.as_dict())
    )
    run_regrid(store, RegridConfig([2025], output_path=f"{tmp_path}/cells"))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/cells_rejects").drop("run_at"),
        [("block", "a#0#1", "bad_length", 2)],
    )
