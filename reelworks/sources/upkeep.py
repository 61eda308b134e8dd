"""Compaction to keep reads fast as appends and amendments accumulate. It rewrites few rows and changes no data."""

from collections import defaultdict
from itertools import accumulate

from reelworks.sources.layout import (
    AMENDMENT_TABLES,
    TIME_PARTITIONING,
    find_overlapping_folders,
    period_of,
)
from reelworks.sources.warehouse import Warehouse

# Maximum number of folders in a table or partition before the small ones are compacted.
MAX_FOLDERS = 8
# A partition is rewritten once its amendments reach this fraction of its size.
MIN_AMENDMENT_RATIO = 0.05


def compact_small_folders(warehouse: Warehouse, *names: str) -> None:
    """Compact the small folders created by appends. Large folders are skipped to limit write amplification."""
    folders_by_table = {
        name: folders
        for name in names
        if (folders := _find_small_folders(warehouse, name))
    }
    if folders_by_table:
        with warehouse.commit() as commit:
            for name, folders in folders_by_table.items():
                commit.rewrite(name, folders)


def merge_amendments(
    warehouse: Warehouse, name: str, min_ratio: float = MIN_AMENDMENT_RATIO
) -> None:
    """Merge amendments into partitions where they reach ``min_ratio`` of the partition size. The rest stay staged."""
    if AMENDMENT_TABLES[name] not in warehouse or warehouse.rests_on_export(name):
        return
    amendments = warehouse[AMENDMENT_TABLES[name]]
    period = TIME_PARTITIONING[name].of_row()
    counts = dict(amendments.groupBy(period).count().collect())
    folders = _group_folders_by_period(warehouse, name)
    bytes_per_row = _get_total_size(
        warehouse, warehouse.folders(AMENDMENT_TABLES[name])
    ) / max(sum(counts.values()), 1)
    if periods_to_merge := [
        key
        for key, n in counts.items()
        if n * bytes_per_row >= min_ratio * _get_total_size(warehouse, folders[key])
    ]:
        folders_to_rewrite = [
            folder for key in periods_to_merge for folder in folders[key]
        ]
        with warehouse.commit() as commit:
            commit.rewrite(name, folders_to_rewrite)
            commit.rewrite(
                AMENDMENT_TABLES[name],
                find_overlapping_folders(
                    warehouse.folders(AMENDMENT_TABLES[name]), folders_to_rewrite
                ),
                ~period.isin(periods_to_merge),
            )


def _group_folders_by_period(warehouse: Warehouse, name: str) -> dict[str, list[str]]:
    folders = defaultdict(list)
    for folder in warehouse.folders(name):
        folders[period_of(folder) if name in TIME_PARTITIONING else ""].append(folder)
    return folders


def _get_total_size(warehouse: Warehouse, folders: list[str]) -> int:
    return sum(map(warehouse.folder.size, folders))


def _find_small_folders(warehouse: Warehouse, name: str) -> list[str]:
    """Return compaction candidates from each partition with more than ``MAX_FOLDERS`` folders.

    Folders are selected smallest first, through the last one that is at most twice the total size of those before it.
    """
    small_folders = []
    for partition_folders in _group_folders_by_period(warehouse, name).values():
        if len(partition_folders) > MAX_FOLDERS:
            sizes, folders = zip(
                *sorted(
                    (warehouse.folder.size(folder), folder)
                    for folder in partition_folders
                )
            )
            cutoffs = [
                index + 1
                for index, cumulative_size in enumerate(accumulate(sizes[:-1]), 1)
                if sizes[index] <= 2 * cumulative_size
            ]
            small_folders += folders[: max(cutoffs, default=0)]
    return small_folders
