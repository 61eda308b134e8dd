"""Run pipeline stages in sequence, each reading the materialized output of the previous stage."""

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators.relational import union_all
from reelworks.session import WRITE_SETTINGS, overridden
from reelworks.sources.files import Folder
from reelworks.sources.scratch import new_folder, scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def apply_stages(stages: Sequence[Stage], docs: DataFrame, input_dir: str) -> DataFrame:
    """Run the stages and return the final output.

    Scratch space holds only the current stage's input, intermediate data and output.
    """
    spark, prev_folder = docs.sparkSession, None
    for stage in stages:
        folder = Folder(spark, new_folder(spark, "stage"))
        docs = _materialise_stage(stage, docs, input_dir, folder.path)
        folder.remove_at_exit()
        if prev_folder:
            prev_folder.remove()
        prev_folder = folder
    return docs


def resume_stages(
    stages: Sequence[Stage], docs: DataFrame, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run the stages not yet completed in ``output_dir`` and return every stage's output by name.

    Each attempt writes to its own folder and is committed by a manifest in ``_stages``, so partial output from an
    interrupted attempt is never read. Raises ``ValueError`` if existing output came from other input files or stages.
    """
    spark = docs.sparkSession
    output = Folder(docs.sparkSession, output_dir)
    results = {}
    for stage_number, (name, transform) in enumerate(stages, 1):
        source_hash = hashlib.sha256(
            "\n".join([name, *sorted(docs.inputFiles())]).encode()
        ).hexdigest()
        if manifest_json := output.read_last(f"_stages/{stage_number}.json"):
            manifest = json.loads(manifest_json)
            if manifest["source"] != source_hash:
                raise ValueError(
                    f"stage {stage_number} in {output_dir} is not {name} of this input; choose a new folder"
                )
            docs = spark.read.parquet(output / manifest["folder"])
        else:
            manifest = {
                "source": source_hash,
                "folder": f"{stage_number}-{name}-{uuid.uuid4().hex}",
            }
            docs = _materialise_stage(
                (name, transform), docs, input_dir, output / manifest["folder"]
            )
            output.create(f"_stages/{stage_number}.json", json.dumps(manifest))
        results[name] = docs
    return results


def count_removed_rows(
    docs: DataFrame, stage_outputs: dict[str, DataFrame]
) -> DataFrame:
    """Count removed rows as ``n_rows`` per ``doc_id`` and ``stage``, omitting zeros. Reads only the id column.

    ``stage_outputs`` maps the names of one or more filter stages to their outputs, in pipeline order.
    """
    deltas = []
    for before, (name, after) in zip(
        [docs, *stage_outputs.values()], stage_outputs.items()
    ):
        for df, delta in ((before, 1), (after, -1)):
            deltas.append(
                df.select(
                    "doc_id", F.lit(name).alias("stage"), F.lit(delta).alias("change")
                )
            )
    return (
        union_all(deltas)
        .groupBy("doc_id", "stage")
        .agg(F.sum("change").alias("n_rows"))
        .filter("n_rows > 0")
    )


def _materialise_stage(
    stage: Stage, docs: DataFrame, input_dir: str, path: str
) -> DataFrame:
    """Write a stage's output to a new folder, release its intermediate data and read the output back."""
    spark, (_, transform) = docs.sparkSession, stage
    with scratch_scope():
        result = transform(spark, docs, input_dir)
        with overridden(spark, WRITE_SETTINGS):
            result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
