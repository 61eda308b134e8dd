"""Jobs that normalize inconsistently spelled IDs and names when loading an export or ingesting feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators import inbox
from reelworks.operators.relational import union_all
from reelworks.operators.respelling import (
    normalize_table,
    normalize_feed,
    normalize_messages,
)
from reelworks.operators.spellings import (
    COLLATION,
    OCCURRENCE_KEY,
    get_canonical_spellings,
    get_distinct_spellings,
    match_feed_spellings,
    find_variant_spellings,
)
from reelworks.plans import inputs
from reelworks.plans.loading import load_export
from reelworks.policy import AWARD_BONUS, PLAN_PRICES, RUN_DATE
from reelworks.sources.export import StoredExport
from reelworks.sources.schemas import EXPORTED_TABLES, FEEDS
from reelworks.sources.scratch import (
    map_concurrently,
    materialize_all,
    materialize_with_metrics,
    scratch_scope,
)
from reelworks.sources.warehouse import Warehouse

CORRECTIONS = "spelling_corrections"
QUARANTINE = "spelling_quarantine"
FEED_CORRECTIONS = "feed_corrections"
# Lookup table of canonical IDs and names, and the progress key for the collation used to match variants to them.
REGISTER = "spelling_register"
COLLATION_NOTE = "spellings/collation"


def unify_spellings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    collation: str = COLLATION,
    n_buckets: int | None = None,
) -> DataFrame:
    """Load the export, normalizing IDs and names that differ only by case or trailing spaces.

    For example, "oscar " then qualifies for the award bonus, "Drama" and "drama" count as one genre, and reviews join
    to their films. Awards and plans use the spelling defined in the policy; other values use their most frequent one.
    Rows and nested records whose normalized key would be a duplicate go to ``spelling_quarantine``. Like any load, this
    resets the warehouse. Canonical spellings are stored in ``spelling_register``, which ``respell_feeds`` uses to
    normalize later feed data.

    Returns each corrected occurrence, with a ``refused`` flag indicating whether its row was rejected.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    _load_unified(tables, collation, n_buckets)
    return tables[CORRECTIONS]


def respell_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest new rows from the four feeds, normalizing IDs and names to the warehouse's canonical spellings.

    For example, a request for "F1 " matches film "f1", and a purchase by "U7" does not duplicate account "u7". For an
    ID that is not yet in the warehouse, the most frequent spelling among the new rows becomes canonical. Inbox messages
    that fail validation on the run date are left unchanged.

    After the first run, batch jobs read the normalized copies and only see new feed data once this job has ingested it;
    ``apply_feeds`` runs it first. The warehouse must have been loaded by ``unify_spellings``; if it is empty, that load
    runs automatically.

    Returns every occurrence corrected since that load.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    if not tables.version:
        _load_unified(tables)
    if not is_unified(tables):
        raise ValueError(f"load {tables.folder.path} with unify_spellings first")
    with scratch_scope(), tables.commit() as commit:
        unprocessed = {
            name: inputs.read_unprocessed_rows(
                tables, tables.export.read(name), name
            ).distinct()
            for name in FEEDS
        }
        validated_messages = inbox.validate_messages(unprocessed.pop("inbox"), run_date)
        validated_messages, *typed_feeds = materialize_all(
            validated_messages, *unprocessed.values()
        )
        feeds, records = dict(zip(unprocessed, typed_feeds)), [
            inbox.get_accepted_records(validated_messages, kind)
            for kind in inbox.RECORD_SCHEMAS
        ]

        sources = [*feeds.items(), *(("inbox", df) for df in records)]
        match_result = match_feed_spellings(
            sources, tables[REGISTER], tables.progress(COLLATION_NOTE)
        )
        variants, metrics = materialize_with_metrics(
            match_result.variants, feeds=F.collect_set("table_name")
        )
        feeds["inbox"] = validated_messages.select(*FEEDS["inbox"])

        def apply_corrections(name: str) -> DataFrame:
            feed_variants = variants.filter(F.col("table_name") == name)
            return (
                normalize_messages(feeds[name], records, feed_variants)
                if name == "inbox"
                else normalize_feed(feeds[name], feed_variants)
            )

        feeds |= dict(
            zip(
                metrics["feeds"],
                map_concurrently(spark, apply_corrections, metrics["feeds"]),
            )
        )
        for name, df in (
            feeds | {REGISTER: match_result.new_spellings, FEED_CORRECTIONS: variants}
        ).items():
            commit.append(name, df)
    return tables[FEED_CORRECTIONS]


def is_unified(tables: Warehouse) -> bool:
    """Return whether the warehouse's latest load was a completed ``unify_spellings`` run."""
    return tables.progress(COLLATION_NOTE) is not None


def _load_unified(
    tables: Warehouse, collation: str = COLLATION, n_buckets: int | None = None
) -> None:
    spark = tables.spark
    map_concurrently(spark, tables.export.verify, EXPORTED_TABLES)
    export_tables = {name: tables.export.read(name) for name in EXPORTED_TABLES}
    policy_spellings = spark.range(1).select(
        F.lit([*AWARD_BONUS]).alias("award"), F.lit([*PLAN_PRICES]).alias("plan_name")
    )
    with scratch_scope():
        spellings = get_distinct_spellings([*export_tables.values(), policy_spellings])
        variants = find_variant_spellings(
            export_tables, collation, policy_spellings, spellings
        ).drop("clashes")
        variants, metrics = materialize_with_metrics(
            variants, tables=F.collect_set("table_name")
        )
        results = map_concurrently(
            spark,
            lambda name: normalize_table(name, export_tables[name], variants),
            metrics["tables"],
        )
        export_tables |= {
            name: result.rows for name, result in zip(metrics["tables"], results)
        }

        empty_df = variants.selectExpr("table_name", "row_key", "'' AS record").limit(0)
        rejected_rows = union_all([empty_df, *(result.refused for result in results)])
        rejected_keys = rejected_rows.selectExpr(
            "table_name", "row_key", "true AS refused"
        ).distinct()
        corrections = variants.join(rejected_keys, OCCURRENCE_KEY[:2], "left").fillna(
            False, "refused"
        )
        extra_tables = {
            CORRECTIONS: corrections,
            QUARANTINE: rejected_rows,
            REGISTER: get_canonical_spellings(spellings, variants),
        }
        load_export(
            tables,
            StoredExport(spark, tables.export.folder, export_tables),
            n_buckets,
            extra_tables,
        )
    tables.note({COLLATION_NOTE: collation})
