"""Detect variant spellings of exported ids and names that a case-insensitive database would treat as equal.

Columns that identify the same kind of entity form a *domain*, recorded in the ``pool`` column. Within a domain,
spellings match if their lowercase forms are equal under a collation. Only distinct spellings are compared, and only
rows containing an ambiguous spelling are processed further.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reelworks.operators.integrity import Tables, row_key
from reelworks.operators.relational import join_skew_aware, union_all
from reelworks.sources.export import BRIDGES, NESTED_TABLES
from reelworks.sources.schemas import PRIMARY_KEYS
from reelworks.sources.scratch import materialize, materialize_with_metrics

# Ignores trailing spaces only. UNICODE_CI_AI_RTRIM, for example, would also ignore accents.
COLLATION = "UTF8_BINARY_RTRIM"

# The columns and array fields in each domain. A domain is named after its first entry.
DOMAINS = (
    ("film_id",),
    ("file_id",),
    ("user_id",),
    ("actor_id",),
    ("director_id",),
    ("win_id",),
    ("award",),
    ("genres",),
    ("device_id",),
    ("card_id", "default_card_id"),
    ("server_id", "cached_on"),
    ("container_id", "blocked_containers"),
    ("country", "origin_country"),
    ("plan_name", "due_plan"),
    ("first_language", "audio_languages", "subtitle_languages"),
)
DOMAIN_BY_COLUMN = {name: names[0] for names in DOMAINS for name in names}

SPELLING_KEY = ["pool", "spelling"]
OCCURRENCE_KEY = ["table_name", "row_key", "column_name", "spelling"]


class DomainField(NamedTuple):
    """A column or array field in a domain: its ``name``, its ``path`` and a SQL expression for a row's ``values``."""

    name: str
    path: str
    values: str

    @property
    def column(self) -> str:
        """The top-level column that contains this field."""
        return self.path.partition(".")[0]

    @property
    def is_list(self) -> bool:
        """Whether the field can hold multiple values per row."""
        return self.values == self.path


class SpellingMatchResult(NamedTuple):
    """Occurrences of ``variants`` in new rows, each with its ``canonical`` spelling, and the ``new_spellings`` to store."""

    variants: DataFrame
    new_spellings: DataFrame


def get_distinct_spellings(sources: Iterable[DataFrame]) -> DataFrame:
    """Materialize the distinct (``pool``, ``spelling``) pairs in the source tables."""
    return materialize(
        union_all(
            _explode_spellings(rows).select(SPELLING_KEY) for rows in sources
        ).distinct()
    )


def find_variant_spellings(
    tables: Tables,
    collation: str = COLLATION,
    reference: DataFrame | None = None,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """Return occurrences of spellings other than the ``canonical`` one (the most frequent, ties broken by sort order).

    Occurrences are deduplicated on ``table_name``, ``row_key``, ``column_name`` and ``spelling``. ``clashes`` is true
    if the occurrence is part of a warehouse key that collides with another key in the same table, so that one of the
    two would be rejected. ``tables`` holds exported tables and feeds. Spellings in the domain columns of ``reference``
    are canonical regardless of frequency. Pass ``spellings`` to reuse a ``get_distinct_spellings`` result that covers
    both inputs.
    """
    normalize = partial(_normalize_text, collation)
    spellings = spellings or get_distinct_spellings(
        [*tables.values(), *([reference] if reference else [])]
    )
    spellings = spellings.withColumn("folded", normalize("spelling"))
    match_groups = spellings.groupBy("pool", "folded").agg(
        F.min("spelling").alias("lowest"), F.count("*").alias("n")
    )
    ambiguous = join_skew_aware(
        spellings, match_groups.filter("n > 1"), ["pool", "folded"], "inner"
    ).drop("folded", "n")
    ambiguous, metrics = materialize_with_metrics(
        ambiguous, pools=F.collect_set("pool")
    )

    table_occurrences = (
        _to_occurrences(
            name,
            _explode_spellings(rows, metrics["pools"]).join(ambiguous, SPELLING_KEY),
            rows,
        )
        for name, rows in tables.items()
    )
    occurrences = materialize(union_all(table_occurrences).distinct())
    counts = occurrences.groupBy("lowest", *SPELLING_KEY).count()
    if reference:
        # Reference spellings take precedence because their count is null and nulls sort first.
        counts = union_all(
            [
                counts,
                _explode_spellings(reference)
                .select(SPELLING_KEY)
                .join(ambiguous, SPELLING_KEY),
            ]
        )
    canonical = counts.groupBy("pool", "lowest").agg(
        F.expr("min((-count, spelling)).spelling AS canonical")
    )
    return (
        join_skew_aware(occurrences, canonical, ["pool", "lowest"], "inner")
        .filter("spelling <> canonical")
        .join(_find_key_collisions(occurrences, normalize), OCCURRENCE_KEY, "left")
        .select(*OCCURRENCE_KEY, "canonical", F.isnotnull("clashes").alias("clashes"))
    )


def get_canonical_spellings(spellings: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the distinct spellings excluding variants. Within a domain, each is unique after normalization."""
    domain_map = F.create_map(
        *(F.lit(name) for pair in DOMAIN_BY_COLUMN.items() for name in pair)
    )
    variant_spellings = variants.select(
        domain_map[F.col("column_name")].alias("pool"), "spelling"
    ).distinct()
    return spellings.join(variant_spellings, SPELLING_KEY, "left_anti")


def match_feed_spellings(
    feeds: Iterable[tuple[str, DataFrame]],
    known_spellings: DataFrame,
    collation: str = COLLATION,
) -> SpellingMatchResult:
    """Match spellings in named feeds to the canonical ``known_spellings``. Each feed's first column must be its row id.

    Among new spellings that match only each other, the most frequent becomes canonical, with ties broken by sort order.
    The known spellings are scanned once and joined only to the feeds' distinct spellings.
    """
    normalized = _normalize_text(collation, "spelling").alias("folded")
    join_key = ["pool", "folded"]
    feed_occurrences = (
        _explode_spellings(rows).withColumns(
            {"table_name": F.lit(name), "row_key": F.expr(row_key(rows.columns[:1]))}
        )
        for name, rows in feeds
    )
    occurrences = materialize(
        union_all(
            rows.select(*OCCURRENCE_KEY, "pool") for rows in feed_occurrences
        ).distinct()
    )
    incoming = materialize(occurrences.groupBy(SPELLING_KEY).count()).select(
        "*", normalized
    )
    matched = known_spellings.select(
        "pool", normalized, F.col("spelling").alias("canonical")
    ).join(incoming, join_key)
    matched = materialize(matched.select(*SPELLING_KEY, "canonical"))

    unmatched = incoming.join(matched, SPELLING_KEY, "left_anti")
    most_frequent = unmatched.groupBy(join_key).agg(
        F.expr("min((-count, spelling)).spelling AS canonical")
    )
    resolved = materialize(
        join_skew_aware(unmatched, most_frequent, join_key, "inner").select(
            *SPELLING_KEY, "canonical"
        )
    )
    variants = occurrences.join(
        matched.union(resolved).filter("spelling <> canonical"), SPELLING_KEY
    )
    return SpellingMatchResult(
        variants.select(*OCCURRENCE_KEY, "canonical"),
        resolved.filter("spelling = canonical").select(SPELLING_KEY),
    )


def places(rows: DataFrame) -> Iterator[DomainField]:
    """Yield the table's columns and array fields that belong to a domain."""
    for column in rows.schema:
        is_list = isinstance(column.dataType, ArrayType)
        if is_list and isinstance(column.dataType.elementType, StructType):
            paths = {
                name: f"{column.name}.{name}"
                for name in column.dataType.elementType.names
            }
        else:
            paths = {column.name: column.name}
        for name in sorted(paths.keys() & DOMAIN_BY_COLUMN.keys()):
            yield DomainField(
                name, paths[name], paths[name] if is_list else f"array({name})"
            )


def _normalize_text(collation: str, text: Column | str) -> Column:
    return F.collate(F.lower(text), collation)


def _explode_spellings(
    rows: DataFrame, pools: Collection[str] = DOMAIN_BY_COLUMN.values()
) -> DataFrame:
    """Explode to one row per non-null ``spelling`` in the given domains, adding its ``column_name`` and ``pool``."""
    stack_args = [
        f"'{field.name}', '{DOMAIN_BY_COLUMN[field.name]}', {field.values}"
        for field in places(rows)
        if DOMAIN_BY_COLUMN[field.name] in pools
    ]
    if not stack_args:
        return rows.limit(0).withColumns(
            dict.fromkeys(["column_name", *SPELLING_KEY], F.lit(""))
        )
    unpivoted = rows.selectExpr(
        "*",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, pool, spelling)",
    )
    return unpivoted.withColumn("spelling", F.explode("spelling")).filter(
        "spelling IS NOT NULL"
    )


def _to_occurrences(
    table: str, exploded_spellings: DataFrame, rows: DataFrame
) -> DataFrame:
    """Convert exploded spellings to occurrences, each with the warehouse ``keys`` that contain it."""
    when_clauses = " ".join(
        f"WHEN '{field.name}' THEN {_containing_keys_sql(table, field)}"
        for field in places(rows)
    )
    return exploded_spellings.selectExpr(
        f"'{table}' AS table_name",
        f"{row_key(PRIMARY_KEYS.get(table, rows.columns[:1]))} AS row_key",
        "column_name",
        *SPELLING_KEY,
        "lowest",
        f"CASE column_name {when_clauses} END AS keys",
    )


def _containing_keys_sql(table: str, place: DomainField) -> str:
    """Build SQL for the keys that contain this field's spelling, each as an array of table name followed by key values."""
    primary_key = PRIMARY_KEYS.get(table, [])
    array_exprs = ["cast(array() AS array<array<string>>)"]
    if place.path in primary_key:
        array_exprs.append(
            f"array(array('{table}', {', '.join(f'string({column})' for column in primary_key)}))"
        )
        if table == "subscribers":
            array_exprs.append(
                "if(due_on IS NULL, array(), array(array('payments_due', user_id)))"
            )
    for name, source in NESTED_TABLES.items():
        if source.owner != table or name not in PRIMARY_KEYS:
            continue
        if name in BRIDGES and place.path in primary_key:
            array_exprs.append(
                f"transform({source.entries}, entry -> array('{name}', spelling, entry))"
            )
        elif name in BRIDGES and place.path == source.entries:
            array_exprs.append(f"array(array('{name}', {primary_key[0]}, spelling))")
        elif place.path == f"{source.entries}.{PRIMARY_KEYS[name][0]}":
            array_exprs.append(f"array(array('{name}', spelling))")
    return f"concat({', '.join(array_exprs)})"


def _find_key_collisions(
    occurrences: DataFrame, normalize: Callable[[Column], Column]
) -> DataFrame:
    """Return occurrences with colliding keys. Such keys differ in an ambiguous spelling, so both are in the input."""
    keys = occurrences.withColumn("key", F.explode("keys")).select(
        *OCCURRENCE_KEY, "key", F.transform("key", normalize).alias("folded")
    )
    key_groups = keys.groupBy("folded").agg(
        (F.min("key") != F.max("key")).alias("clashes")
    )
    return (
        join_skew_aware(keys, key_groups.filter("clashes"), ["folded"], "inner")
        .select(*OCCURRENCE_KEY, "clashes")
        .distinct()
    )
