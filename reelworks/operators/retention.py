"""Identify long-inactive subscribers and the related rows to erase with them.

``tables`` maps names to deduplicated warehouse tables. Rows to erase are identified by *deletion keys*: for each
table, the full or partial key values of the rows to delete.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_start
from reelworks.operators.bloom import narrowed_to
from reelworks.operators.changes import delete_by_key
from reelworks.operators.integrity import FOREIGN_KEYS, ForeignKey, Tables
from reelworks.operators.relational import join_skew_aware, union_all
from reelworks.sources.schemas import CONNECTION_KEY, PRIMARY_KEYS
from reelworks.sources.scratch import materialize, materialize_all

USER = ["user_id"]

# Tables in which each row belongs to the user it references.
USER_OWNED_TABLES = (
    "subscribers",
    "payments_due",
    "payments",
    "reviews",
    "connections",
    "card_holders",
    "device_holders",
)
# Tables whose rows can be shared by several users, mapped to the bridge table that links them to those users.
SHARED_TABLES = {"cards": "card_holders", "devices": "device_holders"}
PERSONAL_TABLES = (*USER_OWNED_TABLES, "viewings", *SHARED_TABLES)

ERASURE_FOREIGN_KEYS = (
    *FOREIGN_KEYS,
    *(
        ForeignKey(holders, *PRIMARY_KEYS[name], name)
        for name, holders in SHARED_TABLES.items()
    ),
)


def find_dormant_users(tables: Tables, cutoff_date: date) -> DataFrame:
    """Return subscribers with no payment, due date or connection on or after the cutoff. Tolerates duplicate rows."""
    recent_activity = [
        tables["payments"].filter(F.col("paid_on") >= cutoff_date),
        tables["payments_due"].filter(F.col("due_on") >= cutoff_date),
        tables["connections"].filter(F.col("conn_ts") >= day_start(cutoff_date)),
    ]
    active_users = union_all(df.select(USER) for df in recent_activity).distinct()
    return tables["subscribers"].select(USER).join(active_users, USER, "left_anti")


def erasure_marks(tables: Tables, users: DataFrame) -> dict[str, DataFrame]:
    """Return deletion keys for the users' rows, and for their cards and devices that no remaining row references."""
    deletion_keys = dict.fromkeys(USER_OWNED_TABLES, users)
    deletion_keys["viewings"] = materialize(
        narrowed_to(tables["connections"], users, USER).select(CONNECTION_KEY)
    )

    def find_orphaned_keys(name: str) -> DataFrame:
        key = PRIMARY_KEYS[name]
        referenced_keys = union_all(
            delete_by_key(tables[fk.table].select(*USER, *fk.columns).distinct(), users)
            .drop(*USER)
            .toDF(*key)
            for fk in ERASURE_FOREIGN_KEYS
            if fk.target == name
        )
        return (
            narrowed_to(tables[SHARED_TABLES[name]], users, USER)
            .select(key)
            .subtract(referenced_keys.distinct())
        )

    return deletion_keys | dict(
        zip(SHARED_TABLES, materialize_all(*map(find_orphaned_keys, SHARED_TABLES)))
    )


def build_erasure_report(tables: Tables, deletion_keys: Tables) -> DataFrame:
    """Count the deleted rows of each type per erased user. A shared card or device counts for each of its holders."""
    users = deletion_keys["subscribers"]
    user_rows = {
        name: narrowed_to(tables[name], users, USER) for name in USER_OWNED_TABLES
    }
    view_counts = (
        narrowed_to(tables["viewings"], deletion_keys["viewings"], CONNECTION_KEY)
        .groupBy(CONNECTION_KEY)
        .count()
    )
    counts = {
        f"n_{name}": user_rows[name].withColumn("count", F.lit(1))
        for name in ("payments", "reviews", "connections")
    }
    counts["n_views"] = user_rows["connections"].join(view_counts, CONNECTION_KEY)
    for name, holders in SHARED_TABLES.items():
        counts[f"n_{name}"] = (
            user_rows[holders]
            .join(deletion_keys[name], PRIMARY_KEYS[name])
            .withColumn("count", F.lit(1))
        )
    all_counts = union_all(
        [
            users,
            *(
                df.select(*USER, F.col("count").alias(name))
                for name, df in counts.items()
            ),
        ]
    )
    return all_counts.groupBy(USER).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts)
    )


def find_broken_foreign_keys(before: Tables, after: Tables) -> DataFrame:
    """Return the ``table_name`` and ``rule`` of each foreign key that still references a deleted row."""

    def find_dangling_references(fk: ForeignKey) -> DataFrame:
        key = PRIMARY_KEYS[fk.target]
        deleted_keys = (
            before[fk.target]
            .select(key)
            .subtract(after[fk.target].select(key))
            .toDF(*fk.columns)
        )
        dangling = join_skew_aware(
            after[fk.table].select(fk.columns).distinct(),
            deleted_keys,
            fk.columns,
            "left_semi",
        )
        return dangling.select(
            F.lit(fk.table).alias("table_name"), F.lit(fk.rule).alias("rule")
        )

    return union_all(
        find_dangling_references(fk)
        for fk in ERASURE_FOREIGN_KEYS
        if fk.target in after
    ).distinct()
