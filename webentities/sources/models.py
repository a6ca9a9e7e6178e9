"""Save and load site-entity affinity models as two Parquet tables of factor vectors on shared storage.

The table names and schemas match the data folder layout, so a saved model can be read as a data folder.
"""

from pyspark.sql import SparkSession

from webentities.operators.affinity.model import RANK, AffinityModel
from webentities.session import run_concurrently
from webentities.sources.sinks import write_table
from webentities.sources.tables import load, table_path

SITE_TABLE = "site_factors"
ENTITY_TABLE = "entity_factors"


def save_model(model: AffinityModel, folder: str) -> AffinityModel:
    """Write a model to a new folder and return a model backed by the saved tables."""
    sites, entities = run_concurrently(
        model.sites.sparkSession,
        lambda: write_table(model.sites, table_path(folder, SITE_TABLE)),
        lambda: write_table(model.entities, table_path(folder, ENTITY_TABLE)),
    )
    return AffinityModel(sites, entities, model.rank)


def load_model(spark: SparkSession, folder: str) -> AffinityModel:
    """Load a model from a folder, inferring its rank from the factor vector length."""
    sites = load(spark, folder, SITE_TABLE)
    entities = load(spark, folder, ENTITY_TABLE)
    first_row = entities.select("features").first()
    return AffinityModel(
        sites, entities, len(first_row.features) if first_row else RANK
    )
