"""Find the cells most similar to query vectors (probes), using a full scan or a persisted index.

Probes are sent to the tasks in batches, each as a matrix. Every Arrow batch yields only its top-k
candidates per probe, and Spark prunes those again within each task before the shuffle.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT
from gridloom.kernels import arrays
from gridloom.kernels.nearest import IvfListStats, top_k_matches, to_unit_vectors
from gridloom.learning.lists import train_ivf_lists
from gridloom.operators.cells import CELL_KEY
from gridloom.operators.groups import pages, top_n_per_group
from gridloom.operators.joins import is_one_of
from gridloom.workspace import run_concurrently, materialise_with_count

DEFAULT_TOP_K = 20
PROBES_PER_PASS = 2_048
# In standard deviations; infinity scans every IVF list and makes the search exact.
DEFAULT_SEARCH_EFFORT = 6.0

_CANDIDATE_SCHEMA = "probe_id long, bng_ref string, year smallint, similarity double"
_MEMBER_SCHEMA = (
    "bng_ref string, year smallint, list_id int, bands binary, group_id long"
)
_IVF_LIST_SCHEMA = (
    "list_id int, group_id long, centre array<double>, spread double, size long"
)


def _iter_probe_batches(probes: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ids and unit vectors for probes with a non-zero embedding of 64 finite elements."""
    valid_probes = probes.select("probe_id", "embedding").where(
        f"""size(embedding) = {BAND_COUNT} AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
    )
    for batch in pages(valid_probes, "probe_id", PROBES_PER_PASS):
        yield batch["probe_id"].to_numpy(), arrays.normalise_rows(
            arrays.matrix(batch["embedding"]).astype(np.float64)
        )


def _build_candidate_batch(
    probe_ids: np.ndarray,
    rows: pa.RecordBatch,
    places: np.ndarray,
    similarities: np.ndarray,
) -> pa.RecordBatch:
    key_columns = {name: rows[name].take(places) for name in CELL_KEY}
    return pa.record_batch(
        {"probe_id": probe_ids, **key_columns, "similarity": similarities}
    )


def _ranked(spark: SparkSession, candidate_dfs: list[DataFrame], k: int) -> DataFrame:
    all_candidates = (
        reduce(DataFrame.union, candidate_dfs)
        if candidate_dfs
        else spark.createDataFrame([], _CANDIDATE_SCHEMA)
    )
    top_matches = top_n_per_group(
        all_candidates, k, "match_rank", ["probe_id"], [F.desc("similarity"), *CELL_KEY]
    )
    return top_matches.select("probe_id", "match_rank", *CELL_KEY, "similarity")


def exact_search(
    probes: DataFrame, complete_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top-k most similar rows for each valid probe, breaking ties by ascending bng_ref, then year."""

    def scan(probe_ids: np.ndarray, query_vectors: np.ndarray) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.sort_by([(name, "ascending") for name in CELL_KEY])
                query_idx, row_idx, similarities = top_k_matches(
                    query_vectors, to_unit_vectors(arrays.matrix(rows["bands"])), k
                )
                yield _build_candidate_batch(
                    probe_ids[query_idx], rows, row_idx, similarities
                )

        return complete_df.select(*CELL_KEY, "bands").mapInArrow(
            search_partition, _CANDIDATE_SCHEMA
        )

    return _ranked(
        probes.sparkSession,
        [scan(*probe_batch) for probe_batch in _iter_probe_batches(probes)],
        k,
    )


class SearchIndex:
    """An inverted-file (IVF) index stored in a directory, with list metadata in ``lists`` and all rows in ``members``.

    Members are partitioned by ``group_id`` and sorted by ``list_id``, so a search can skip most irrelevant data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @classmethod
    def build(cls, complete_df: DataFrame, path: str) -> "SearchIndex":
        """Build and write an index of all rows, using about sqrt(row count) IVF lists."""
        spark = complete_df.sparkSession
        rows, row_count = materialise_with_count(complete_df.select(*CELL_KEY, "bands"))
        quantiser, list_stats = train_ivf_lists(
            rows, row_count, CELL_KEY, "bands", math.isqrt(row_count) + 1
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bands = arrays.matrix(batch["bands"])
                list_ids = quantiser.list_of(to_unit_vectors(bands))
                member_columns = {
                    "list_id": list_ids,
                    "bands": arrays.to_binary_column(bands),
                }
                member_columns["group_id"] = quantiser.groups[list_ids]
                yield pa.record_batch(
                    {name: batch[name] for name in CELL_KEY} | member_columns
                )

        rebalanced_df = rows.mapInArrow(assign_lists, _MEMBER_SCHEMA).hint(
            "rebalance", "group_id"
        )
        members = rebalanced_df.sortWithinPartitions("group_id", "list_id")
        list_metadata = {
            "list_id": np.arange(len(list_stats.sizes), dtype=np.int32),
            "group_id": quantiser.groups,
            "centre": arrays.to_list_column(list_stats.centres),
            "spread": list_stats.spreads,
            "size": list_stats.sizes,
        }
        run_concurrently(
            spark,
            lambda: members.write.partitionBy("group_id").parquet(f"{path}/members"),
            lambda: spark.createDataFrame(pa.table(list_metadata))
            .coalesce(1)
            .write.parquet(f"{path}/lists"),
        )
        return cls(spark, path)

    def lists(self) -> tuple[IvfListStats, np.ndarray]:
        """Load the statistics and group id of each IVF list."""
        list_metadata = (
            self._spark.read.schema(_IVF_LIST_SCHEMA)
            .parquet(f"{self._path}/lists")
            .toArrow()
            .sort_by("list_id")
        )
        list_stats = IvfListStats(
            arrays.matrix(list_metadata["centre"]),
            list_metadata["spread"].to_numpy(),
            list_metadata["size"].to_numpy(),
        )
        return list_stats, list_metadata["group_id"].to_numpy()

    def search(
        self,
        probes: DataFrame,
        k: int = DEFAULT_TOP_K,
        thoroughness: float = DEFAULT_SEARCH_EFFORT,
    ) -> DataFrame:
        """Approximate :func:`exact_search` by reading only the IVF lists likely to contain a match."""
        list_stats, group_ids = self.lists()
        members = self._spark.read.schema(_MEMBER_SCHEMA).parquet(
            f"{self._path}/members"
        )

        def scan(probe_ids: np.ndarray, query_vectors: np.ndarray) -> DataFrame:
            probing_query_idx, probed_list_ids = list_stats.visits(
                query_vectors, k, thoroughness
            )

            def search_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    rows = batch.sort_by(
                        [(name, "ascending") for name in ("list_id", *CELL_KEY)]
                    )
                    member_vectors = to_unit_vectors(
                        arrays.binary_to_int8(rows["bands"]).reshape(-1, BAND_COUNT)
                    )
                    starts = arrays.find_run_starts(rows["list_id"].to_numpy())
                    for start, list_vectors in zip(
                        starts, np.split(member_vectors, starts[1:])
                    ):
                        list_query_idx = probing_query_idx[
                            probed_list_ids == rows["list_id"][start].as_py()
                        ]
                        query_idx, row_idx, similarities = top_k_matches(
                            query_vectors[list_query_idx], list_vectors, k
                        )
                        yield _build_candidate_batch(
                            probe_ids[list_query_idx][query_idx],
                            rows,
                            start + row_idx,
                            similarities,
                        )

            list_filter = is_one_of(
                "group_id", np.unique(group_ids[probed_list_ids])
            ) & is_one_of("list_id", np.unique(probed_list_ids))
            return members.where(list_filter).mapInArrow(
                search_partition, _CANDIDATE_SCHEMA
            )

        return _ranked(
            self._spark,
            [scan(*probe_batch) for probe_batch in _iter_probe_batches(probes)],
            k,
        )
