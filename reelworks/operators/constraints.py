"""Compute the largest subset of the database that satisfies all declared constraints.

A row is *broken* if it violates a constraint itself, and *dependent* if it merely references a rejected row. The
foreign key graph is acyclic, so each table is validated once, in topological order.
"""

from datetime import date
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators import integrity, rules
from reelworks.operators.integrity import (
    CONTAINER_FOREIGN_KEYS,
    FOREIGN_KEYS,
    ForeignKey,
    RowRule,
    Tables,
)
from reelworks.operators.relational import join_skew_aware, union_all
from reelworks.sources.export import NESTED_TABLES, DIMENSION_TABLES
from reelworks.sources.schemas import PRIMARY_KEYS
from reelworks.sources.scratch import materialize_all

VALIDATION_COLUMNS = ["status", "broken_rules", "depends_on"]

# Like ON DELETE SET NULL: a missing or rejected server nulls this foreign key instead of rejecting the view.
OPTIONAL_FOREIGN_KEY = ForeignKey("viewings", "server_id", "servers")

# Referenced tables that stay small as the service grows.
SMALL_TARGETS = ("countries", "servers", "containers")

REFERENCES = (
    *FOREIGN_KEYS,
    ForeignKey("film_cast", "actor_id", "actors"),
    *(
        ForeignKey(
            name, PRIMARY_KEYS[NESTED_TABLES[name].owner][0], NESTED_TABLES[name].owner
        )
        for name in PRIMARY_KEYS
        if name in NESTED_TABLES and name not in DIMENSION_TABLES
    ),
)


def validate_tables(
    tables: Tables, occurrences: Tables, run_date: date
) -> dict[str, DataFrame]:
    """Validate each table, dropping array columns and adding ``status``, ``broken_rules`` and ``depends_on``.

    ``depends_on`` lists the rejected rows that a row references. ``tables`` must have one row per key. An actor, card
    or device is broken if any of its rows in ``occurrences`` is.
    """
    row_rules = integrity.build_row_rules(
        run_date, skipped=OPTIONAL_FOREIGN_KEY.columns
    )
    row_rules.append(
        RowRule(
            "required",
            "film_cast",
            "length:actor_id",
            rules.too_long("actor_id", "actor_id"),
        )
    )
    sorter = TopologicalSorter(
        {name: [fk.target for fk in REFERENCES if fk.table == name] for name in tables}
    )
    sorter.prepare()
    validated_tables = {}
    while ready := sorter.get_ready():
        results = materialize_all(
            *(
                _validate_table(name, tables, occurrences, row_rules, validated_tables)
                for name in ready
            )
        )
        validated_tables |= dict(zip(ready, results))
        sorter.done(*ready)
    return validated_tables


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return validated_df.filter("status = 'kept'").drop(*VALIDATION_COLUMNS)


def refused_rows(validated_tables: Tables) -> DataFrame:
    """Union all rejected rows, with ``table_name``, ``row_key``, the validation columns and ``content`` as JSON."""
    return union_all(
        df.filter("status <> 'kept'").select(
            F.lit(name).alias("table_name"),
            F.expr(integrity.row_key(PRIMARY_KEYS[name])).alias("row_key"),
            *VALIDATION_COLUMNS,
            F.to_json(F.struct(*df.drop(*VALIDATION_COLUMNS).columns)).alias("content"),
        )
        for name, df in validated_tables.items()
    )


def _validate_table(
    name: str,
    tables: Tables,
    occurrences: Tables,
    row_rules: list[RowRule],
    validated_tables: Tables,
) -> DataFrame:
    columns = [
        column
        for column, data_type in tables[name].dtypes
        if not data_type.startswith("array")
    ]
    row_violations = _compact_reasons(
        [
            F.when(F.expr(rule.broken), f"{rule.check}/{rule.rule}")
            for rule in row_rules
            if rule.table == name
        ]
    )
    if name in DIMENSION_TABLES:
        violations_by_key = (
            occurrences[name]
            .withColumn("rule", F.explode(row_violations))
            .groupBy(PRIMARY_KEYS[name])
        )
        violations_by_key = violations_by_key.agg(
            F.sort_array(F.collect_set("rule")).alias("own_faults")
        )
        df = tables[name].join(
            violations_by_key.hint("merge"), PRIMARY_KEYS[name], "left"
        )
    else:
        df = tables[name].withColumn("own_faults", row_violations)

    dangling_refs, rejected_refs = [], []
    for i, fk in enumerate(
        fk for fk in REFERENCES + CONTAINER_FOREIGN_KEYS if fk.table == name
    ):
        df = join_skew_aware(
            df,
            _get_target_key_validity(fk.target, tables, validated_tables).toDF(
                *fk.columns, f"stays_{i}"
            ),
            fk.columns,
        )
        is_target_valid = F.col(f"stays_{i}")
        first_column = F.col(fk.columns[0])
        if fk == OPTIONAL_FOREIGN_KEY:
            df = df.withColumn(fk.rule, F.when(is_target_valid, first_column))
        else:
            dangling_refs.append(
                F.when(
                    first_column.isNotNull() & is_target_valid.isNull(),
                    f"foreign_key/{fk.rule}",
                )
            )
            rejected_refs.append(
                F.when(
                    ~is_target_valid,
                    F.expr(f"'{fk.target}/' || {integrity.row_key(fk.columns)}"),
                )
            )

    violations_by_key = F.concat(
        F.coalesce("own_faults", F.array()), _compact_reasons(dangling_refs)
    )
    status = (
        F.when(F.size("broken_rules") > 0, "broken")
        .when(F.size("depends_on") > 0, "dependent")
        .otherwise("kept")
    )
    annotated_df = df.select(
        *columns,
        violations_by_key.alias("broken_rules"),
        _compact_reasons(rejected_refs).alias("depends_on"),
    )
    return annotated_df.withColumn("status", status)


def _get_target_key_validity(
    target: str, tables: Tables, validated_tables: Tables
) -> DataFrame:
    """Return each key of the referenced table with a validity flag. Containers have no table and are always valid.

    Growing tables are hinted to use a sort-merge join. Size estimates based on compressed files make millions of keys
    look small enough to broadcast, and the driver would then hold a hash table for every foreign key being checked.
    """
    if target in validated_tables:
        key_validity = validated_tables[target].select(
            *PRIMARY_KEYS[target], F.col("status") == "kept"
        )
    else:
        key_validity = integrity.get_target_keys(tables, target).withColumn(
            "stays", F.lit(True)
        )
    return key_validity if target in SMALL_TARGETS else key_validity.hint("merge")


def _compact_reasons(reasons: list[Column]) -> Column:
    return F.array_compact(F.array(*reasons).cast("array<string>"))
