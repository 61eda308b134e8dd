"""Read the service's database export and extract the twenty warehouse tables from it.

The export has eight tables and four feeds, each a Parquet file or folder named ``<table>.parquet``. Lookup and bridge
tables are nested in their parent tables as array columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators.relational import first_per_group, repartition_by_input_size
from reelworks.sources.files import Folder
from reelworks.sources.schemas import COLUMNS, FACT_TABLES, LOADED_KEYS, ddl


@dataclass(frozen=True)
class NestedTable:
    """A table exported as the array column ``entries`` of the parent table ``owner``."""

    owner: str
    entries: str
    essential_fields: tuple[str, ...] = ()


# Bridge tables that link a parent row to scalar values.
BRIDGES = {
    "film_genres": NestedTable("films", "genres"),
    "film_cast": NestedTable("films", "actors.actor_id"),
    "file_audio": NestedTable("film_files", "audio_languages"),
    "file_subtitles": NestedTable("film_files", "subtitle_languages"),
    "server_cache": NestedTable("film_files", "cached_on"),
    "blocked_containers": NestedTable("countries", "blocked_containers"),
    "card_holders": NestedTable("subscribers", "cards.card_id"),
    "device_holders": NestedTable("subscribers", "devices.device_id"),
}
# Records that belong to exactly one parent row.
CHILD_TABLES = {
    "servers": NestedTable("countries", "servers"),
    "award_wins": NestedTable("films", "wins"),
}
# Records that may appear under several parent rows, possibly with conflicting attributes.
DIMENSION_TABLES = {
    "actors": NestedTable(
        "films", "actors", essential_fields=("first_name", "last_name")
    ),
    "cards": NestedTable(
        "subscribers", "cards", essential_fields=("expiry_year", "expiry_month")
    ),
    "devices": NestedTable(
        "subscribers", "devices", essential_fields=("category", "resolution")
    ),
}
NESTED_TABLES = BRIDGES | CHILD_TABLES | DIMENSION_TABLES

# Columns that a child record inherits from its parent row. A server uses its country's coordinates.
INHERITED_COLUMNS = {"servers": ["country", "lon", "lat"], "award_wins": ["film_id"]}

# Columns that jobs maintain in separate tables and that would go stale in the parent table.
MOVED_COLUMNS = {
    "countries": ["servers"],
    "film_files": ["cached_on"],
    "subscribers": ["cards", "devices", "due_on", "due_amount", "due_plan"],
}


class SchemaMismatchError(ValueError):
    """Raised when an exported table does not match its declared schema."""


@dataclass(frozen=True)
class Export:
    """Reader for an export folder."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a raw exported table or feed with its declared schema."""
        return self.spark.read.schema(ddl(table)).parquet(self._path(table))

    def read_stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw exported table or feed as a file stream."""
        reader = self.spark.readStream.schema(ddl(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream only accepts a single file through a glob pattern. This one also matches a folder of that name.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def verify(self, table: str) -> None:
        """Raise if the files do not match the declared schema. A missing column would otherwise be read as nulls."""
        actual_dtypes = (
            self.spark.read.option("mergeSchema", True)
            .parquet(self._path(table))
            .dtypes
        )
        differences = sorted(set(actual_dtypes) ^ set(COLUMNS[table].items()))
        if differences:
            raise SchemaMismatchError(
                f"{self._path(table)} differs from its declared schema in {differences}"
            )

    def table(self, name: str) -> DataFrame:
        """Return a warehouse table or feed. Fact tables and feeds keep their duplicates; the others have unique keys."""
        if name in NESTED_TABLES:
            return explode_nested_table(name, self.read(NESTED_TABLES[name].owner))
        return self.listings(name).filter(
            "due_on IS NOT NULL" if name == "payments_due" else "true"
        )

    def listings(self, name: str) -> DataFrame:
        """Return a table without deduplicating dimensions or filtering payments due. Dimensions include the parent key."""
        if name in DIMENSION_TABLES:
            parent_table = DIMENSION_TABLES[name].owner
            return self.read(parent_table).select(
                F.inline(DIMENSION_TABLES[name].entries), *LOADED_KEYS[parent_table]
            )
        if name in NESTED_TABLES:
            return self.table(name)
        if name == "payments_due":
            subscribers = self.read("subscribers")
            return subscribers.selectExpr(
                "user_id", "due_on", "due_amount AS amount", "due_plan AS plan_name"
            )
        return self.read(name).drop(*MOVED_COLUMNS.get(name, []))

    def sources(self, table: str) -> dict[str, str]:
        """Return an exported table's file paths, each keyed by a fingerprint that changes when the file is modified."""
        folder = Folder(self.spark, self.folder)
        return {
            folder.mark_of(path): path
            for path in map(unquote, self.read(table).inputFiles())
        }

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


@dataclass(frozen=True)
class StoredExport(Export):
    """An export whose eight ``tables`` were loaded from another file format."""

    tables: Mapping[str, DataFrame]

    def read(self, table: str) -> DataFrame:
        """Return a preloaded table."""
        return self.tables[table]


def deduplicate_by_key(name: str, df: DataFrame) -> DataFrame:
    """Return a warehouse table with one row per key. Only fact tables need deduplication."""
    return (
        repartition_by_input_size(df, LOADED_KEYS[name]).distinct()
        if name in FACT_TABLES
        else df
    )


def explode_nested_table(name: str, parent_df: DataFrame) -> DataFrame:
    """Explode a table nested in ``parent_df`` into one row per key."""
    array_column = NESTED_TABLES[name].entries
    key = LOADED_KEYS[name]
    if name in BRIDGES:
        return parent_df.select(
            key[0], F.explode(F.array_distinct(array_column)).alias(key[1])
        )
    if name in CHILD_TABLES:
        return parent_df.select(F.inline(array_column), *INHERITED_COLUMNS[name])
    # On conflict, prefer records with all essential fields, then the greatest values (e.g. the latest card expiry).
    has_essential_fields = F.expr(
        " AND ".join(
            f"{field} IS NOT NULL" for field in NESTED_TABLES[name].essential_fields
        )
    )
    exploded_df = parent_df.select(F.inline(array_column))
    return first_per_group(
        exploded_df,
        key,
        [has_essential_fields.desc(), *map(F.desc, exploded_df.columns)],
    )
