"""Save and load sequence taggers on shared storage.

A tagger is stored as a folder. It holds the weights and an optional cluster lexicon as gzip-compressed JSON Lines,
which tools outside Spark can also produce, and a small metadata file describing its labels, features and tokeniser.
"""

import json
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from webentities.operators.tagging.features import FeatureTemplate
from webentities.operators.tagging.sequence import SequenceTagger
from webentities.operators.tagging.treebank import TextRules
from webentities.sources.filesystem import exists, join, read_text, write_text
from webentities.sources.tables import SCHEMAS

_METADATA_FILE = "tagger.json"
_WEIGHTS_TABLE = "tagger_weights"
_CLUSTERS_TABLE = "word_clusters"


def save_tagger(tagger: SequenceTagger, folder: str) -> str:
    """Write a tagger to a new folder and return the folder.

    The metadata file is written last, so a partially written tagger is treated as missing.
    """
    for name, table in {
        _WEIGHTS_TABLE: tagger.weights,
        _CLUSTERS_TABLE: tagger.clusters,
    }.items():
        if table is not None:
            table.write.json(join(folder, name), compression="gzip")
    metadata = {
        "id": uuid.uuid4().hex,
        "labels": list(tagger.labels),
        "templates": [asdict(template) for template in tagger.templates],
        "has_clusters": tagger.clusters is not None,
        "classes": tagger.classes,
        "tokeniser": "treebank" if tagger.treebank else "plain",
        "text_rules": tagger.treebank and asdict(tagger.treebank),
    }
    write_text(
        tagger.weights.sparkSession, join(folder, _METADATA_FILE), json.dumps(metadata)
    )
    return folder


def load_tagger(spark: SparkSession, folder: str) -> SequenceTagger:
    """Read a saved tagger. Raises :class:`FileNotFoundError` if the folder does not contain one."""
    metadata = _read_metadata(spark, folder)

    def read_table(name: str) -> DataFrame:
        return spark.read.json(
            join(folder, name), schema=SCHEMAS[name], mode="FAILFAST"
        )

    return SequenceTagger(
        weights=read_table(_WEIGHTS_TABLE),
        labels=metadata["labels"],
        templates=[FeatureTemplate(**template) for template in metadata["templates"]],
        clusters=read_table(_CLUSTERS_TABLE) if metadata["has_clusters"] else None,
        classes=metadata.get("classes"),
        treebank=(
            TextRules(**metadata["text_rules"])
            if metadata.get("tokeniser") == "treebank"
            else None
        ),
    )


def tagger_id(spark: SparkSession, folder: str) -> str:
    """Return the unique ID that distinguishes a saved tagger from any other saved to the same folder."""
    return _read_metadata(spark, folder)["id"]


def _read_metadata(spark: SparkSession, folder: str) -> dict:
    path = join(folder, _METADATA_FILE)
    if not exists(spark, path):
        raise FileNotFoundError(
            f"There is no tagger in {folder}: {_METADATA_FILE} is missing."
        )
    return json.loads(read_text(spark, path))
