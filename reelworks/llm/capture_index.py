"""Build a globally sorted capture index using an external merge sort.

Each capture becomes a CDXJ line: URL key, timestamp and details. Tasks sort their lines into runs and range-partition
them into shards using sampled boundaries. Each shard's runs are merged with a loser tree (Knuth, TAOCP 5.4.1). Blocks
arrive in the order the merge consumes them, so only one block per run is held in memory.

A URL's captures can span multiple shards, so the index tolerates heavily skewed URLs.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.llm.batches import Batches
from reelworks.llm.corpus import get_column_type
from reelworks.operators.relational import get_shuffle_partitions
from reelworks.sources.scratch import materialize, materialize_with_metrics

RUN_LINES = 200_000
BLOCK_LINES = 128
LINES_PER_BATCH = 4096
# Use one shard per shuffle partition, provided each gets at least MIN_SHARD_LINES lines.
MIN_SHARD_LINES = 64
SAMPLES_PER_SHARD = 32

URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*?)\.?(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL to a SURT-style sort key, such as ``com,example)/path?a=1&b=2``. Null is treated as empty.

    Lowercases the URL, sorts query parameters, and strips the scheme, user info, leading www, default ports, trailing
    slash and fragment.
    """
    normalized_url = F.lower(
        F.replace(F.coalesce(url, F.lit("")), F.lit(" "), F.lit("%20"))
    )
    host, port, path, query = (
        F.regexp_extract(normalized_url, URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def format_utc_timestamp(rows: DataFrame, column: str) -> Column:
    """A time as ``2024-03-30 12:00:00`` in UTC, or null if it is none. One without a zone is taken to be in UTC.

    ``date_format`` would pass it through the session's zone, in which some times do not exist.
    """
    has_timezone = get_column_type(rows, column) == "timestamp"
    utc_time = (
        F.convert_timezone(None, F.lit("UTC"), column)
        if has_timezone
        else F.col(column)
    )
    return F.substring(
        utc_time.cast("string").try_cast("timestamp_ntz").cast("string"), 1, 19
    )


def build_capture_index(
    captures: DataFrame, detail_cols: Sequence[str], run_lines: int = RUN_LINES
) -> DataFrame:
    """Sort captures by canonicalized ``url``, then by ``fetched_at`` truncated to the second.

    Returns ``url_key``, the 0-based global ``position``, the 1-based ``capture_no`` within each URL key,
    ``index_line`` and the columns in ``detail_cols``. Null timestamps sort first, ties are broken by the serialized
    details, and duplicate rows are preserved.
    """
    timestamp = F.coalesce(
        F.translate(format_utc_timestamp(captures, "fetched_at"), "-: ", ""), F.lit("-")
    )
    line = F.concat_ws(
        " ", url_key("url"), timestamp, F.to_json(F.struct(*detail_cols))
    )
    lines, metrics = materialize_with_metrics(
        captures.select(line.alias("line")), n=F.count("*")
    )
    blocks = lines.mapInArrow(
        partial(
            _build_sorted_runs, _sample_shard_bounds(lines, metrics["n"]), run_lines
        ),
        "shard long, after string, run long, block long, more boolean, lines array<string>",
    )
    merged_df = materialize(
        blocks.repartitionByRange("shard")
        .sortWithinPartitions("shard", "after", "run", "block")
        .mapInArrow(
            _merge_partition,
            "shard long, url_key string, position long, capture_no long, index_line string",
        )
    )
    capture_offset = F.when(
        F.col("url_key") == F.col("open_key"), F.col("open_captures")
    ).otherwise(0)
    parsed_details = F.from_json(
        F.split("index_line", " ", 3)[2], captures.select(*detail_cols).schema
    )
    return (
        merged_df.join(F.broadcast(_compute_shard_offsets(merged_df)), "shard")
        .withColumns(
            {
                "position": F.expr("position + lines_before"),
                "capture_no": F.col("capture_no") + capture_offset,
            }
        )
        .withColumn("details", parsed_details)
        .select("url_key", "position", "capture_no", "index_line", "details.*")
    )


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per level. Ties go to the earlier run."""

    def next_entry(run_index: int) -> tuple[bool, str, int]:
        line = next(runs[run_index], None)
        return line is None, line or "", run_index

    # Node i has children 2i and 2i + 1. The leaves, one per run, start at index k.
    k = len(runs)
    winners = [None] * k + [next_entry(run_index) for run_index in range(k)]
    losers = [None] * k
    for node in reversed(range(1, k)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if runs else (True, "", 0)
    while not winner[0]:
        _, line, run_index = winner
        yield line
        winner = next_entry(run_index)
        node = k + run_index
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner


def _sample_shard_bounds(lines: DataFrame, n_lines: int) -> list[str]:
    n_shards = min(get_shuffle_partitions(lines), n_lines // MIN_SHARD_LINES)
    sampled_rows = lines.sample(
        n_shards * SAMPLES_PER_SHARD / max(n_lines, 1), seed=0
    ).collect()
    return sorted(line for (line,) in sampled_rows)[
        SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
    ]


def _compute_shard_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each shard's line offset, the previous shard's last URL key and that key's running capture count."""
    shard_stats = merged_df.groupBy("shard").agg(
        F.count("*").alias("n_lines"),
        F.max_by(F.struct("url_key", "capture_no"), "position").alias("last"),
    )
    shard_window = Window.orderBy("shard")
    running_captures = F.sum("last.capture_no").over(
        Window.partitionBy("last.url_key").orderBy("shard")
    )
    return shard_stats.withColumn("so_far", running_captures).select(
        "shard",
        (F.sum("n_lines").over(shard_window) - F.col("n_lines")).alias("lines_before"),
        F.lag("last.url_key").over(shard_window).alias("open_key"),
        F.lag("so_far").over(shard_window).alias("open_captures"),
    )


def _build_sorted_runs(bounds: list[str], run_lines: int, batches: Batches) -> Batches:
    """Yield sorted runs as blocks. The merge reads a block after emitting its ``after`` line, or up front if null."""
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    for run_id, unsorted_lines in enumerate(
        batched(lines, run_lines), TaskContext.get().partitionId() << 32
    ):
        rows = []
        for shard, shard_lines in groupby(
            sorted(unsorted_lines), partial(bisect_right, bounds)
        ):
            blocks = list(batched(shard_lines, BLOCK_LINES))
            for block_index, (prev_line, block) in enumerate(
                zip([None, *(block[-1] for block in blocks)], blocks)
            ):
                rows.append(
                    (
                        shard,
                        prev_line,
                        run_id,
                        block_index,
                        block_index + 1 < len(blocks),
                        block,
                    )
                )
        columns = dict(
            zip(["shard", "after", "run", "block", "more", "lines"], zip(*rows))
        )
        yield pa.record_batch(
            columns | {"after": pa.array(columns["after"], pa.string())}
        )


def _merge_shard(blocks: Iterator[dict]) -> Iterator[str]:
    first_blocks, remaining_blocks = [], iter(())
    for block in blocks:
        if block["after"] is not None:
            remaining_blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_run_lines(block: dict) -> Iterator[str]:
        yield from block["lines"]
        while block["more"]:
            block = next(remaining_blocks)
            yield from block["lines"]

    return merge_runs([iter_run_lines(block) for block in first_blocks])


def _merge_partition(batches: Batches) -> Batches:
    def iter_index_rows() -> Iterator[tuple]:
        blocks = (
            block.as_py() for batch in batches for block in batch.to_struct_array()
        )
        for shard, shard_blocks in groupby(blocks, itemgetter("shard")):
            positions = count()
            for key, url_lines in groupby(
                _merge_shard(shard_blocks), lambda line: line.partition(" ")[0]
            ):
                for capture_no, line in enumerate(url_lines, 1):
                    yield shard, key, next(positions), capture_no, line

    for rows in batched(iter_index_rows(), LINES_PER_BATCH):
        yield pa.record_batch(
            dict(
                zip(
                    ["shard", "url_key", "position", "capture_no", "index_line"],
                    zip(*rows),
                )
            )
        )
