"""Data retention job that erases the personal data of dormant subscribers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators import retention
from reelworks.operators.changes import delete_by_key
from reelworks.policy import DORMANT_BEFORE
from reelworks.sources.scratch import (
    materialize_all,
    materialize_with_metrics,
    scratch_scope,
)
from reelworks.sources.warehouse import Commit, Warehouse

ERASURE_LOG = "erasures"


class ReferentialIntegrityError(RuntimeError):
    """Raised when an erasure would leave foreign keys that reference deleted rows."""


def erase_dormant_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date | str = DORMANT_BEFORE,
) -> DataFrame:
    """Erase subscribers with no payment, due date or connection since the cut-off, along with their related records.

    The delete cascades to their dues, payments, reviews, connections, views and recommendations, and to their cards and
    devices unless a remaining row references them. All tables are updated in one commit, and only if no new foreign key
    violations would result, so an interrupted run is safe to retry. Returns the per-user erasure log for this cut-off.

    Data is not erased from the export or from old warehouse directories that are no longer listed in the manifest.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    cut_off = date.fromisoformat(str(cut_off))
    with scratch_scope(), tables.commit() as commit:
        dormant_users = retention.find_dormant_users(
            {name: tables[name] for name in retention.USER_OWNED_TABLES}, cut_off
        )
        users, metrics = materialize_with_metrics(dormant_users, n=F.count("*"))
        if metrics["n"] or ERASURE_LOG not in tables:
            _erase_users(tables, commit, users, cut_off)
    return tables.on_day(ERASURE_LOG, cut_off)


def _erase_users(
    tables: Warehouse, commit: Commit, users: DataFrame, cut_off: date
) -> None:
    tables_before = {name: tables.unique(name) for name in retention.PERSONAL_TABLES}
    if export_backed_tables := list(filter(tables.rests_on_export, tables_before)):
        tables_before |= zip(
            export_backed_tables,
            materialize_all(*map(tables_before.get, export_backed_tables)),
        )
    delete_keys = retention.erasure_marks(tables_before, users)
    tables_after = dict(
        zip(
            tables_before,
            materialize_all(
                *(
                    delete_by_key(df, delete_keys[name])
                    for name, df in tables_before.items()
                )
            ),
        )
    )
    if violations := retention.find_broken_foreign_keys(
        tables_before, tables_after
    ).collect():
        raise ReferentialIntegrityError(", ".join(sorted(map(".".join, violations))))

    for name, df in tables_after.items():
        commit.replace(name, df)
    if "recommendations" in tables:
        commit.replace(
            "recommendations", delete_by_key(tables["recommendations"], users)
        )
    commit.append(
        ERASURE_LOG,
        retention.build_erasure_report(tables_before, delete_keys).withColumn(
            "cut_off", F.lit(cut_off)
        ),
    )
