"""The site-entity affinity model: the dot product of a site vector and an entity vector predicts their count.

Ratings have the columns ``host``, ``token``, ``label`` and ``n``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, try_divide, when

from webentities.functions.evaluation import reused
from webentities.functions.vectors import dot
from webentities.operators.balance import join_lookup
from webentities.operators.counts import ENTITY_KEYS, SITE_KEYS

RANK = 10
SOLVERS = ("spark-ml", "split")


@dataclass(frozen=True)
class AlsSettings:
    """Settings for alternating least squares (ALS). They are never adjusted automatically to the data size.

    Attributes:
        regularisation: L2 penalty on each vector, scaled by its number of ratings.
        solver: ``spark-ml`` is fastest, but holds all ratings of a site or entity in one task. ``split``
            distributes them across tasks and uses double precision. The two use different initial vectors.
        implicit: Model whether a site mentions an entity, using the count as the confidence (Hu, Koren and
            Volinsky, ICDM 2008). This doesn't predict counts but gives far better recommendations.
            Requires ``spark-ml``.
        block_ratings: Target number of rating rows per task; ``spark-ml`` packs them and holds up to
            eight times as many. It doesn't change the model being fitted.
    """

    rank: int = RANK
    iterations: int = 20
    regularisation: float = 1.0
    seed: int = 42
    solver: str = SOLVERS[0]
    implicit: bool = False
    block_ratings: int = 2_000_000

    def __post_init__(self) -> None:
        if self.solver not in SOLVERS or (self.implicit and self.solver != "spark-ml"):
            raise ValueError(
                f"The solver must be one of {SOLVERS}, and spark-ml for implicit ratings."
            )


@dataclass(frozen=True)
class AffinityModel:
    """Latent ``features`` of dimension ``rank`` for each site (``host``) and entity (``token``, ``label``)."""

    sites: DataFrame
    entities: DataFrame
    rank: int = RANK

    def score(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add a ``prediction`` column to a DataFrame with site and entity keys.

        Rows with a missing vector are dropped or, with ``how="left"``, get a null prediction.
        """
        return self._with_vectors(df, how).select(*df.columns, _prediction(self.rank))

    def capture_scores(self, mentions: DataFrame) -> DataFrame:
        """Return ``n_mentions``, ``n_scored`` and ``score_sum`` per ``capture_id`` and ``host``.

        Duplicate mentions are pre-aggregated before the entity join, and each capture's entity vectors are
        summed before the site join.
        """
        n = col("count")
        entities = join_lookup(
            mentions.groupBy("capture_id", *SITE_KEYS, *ENTITY_KEYS).count(),
            self.entities,
            ENTITY_KEYS,
            "left",
        )
        captures = entities.groupBy("capture_id", *SITE_KEYS).agg(
            F.sum(n).alias("n_mentions"),
            F.sum(when(col("features").isNotNull(), n).otherwise(0)).alias("n_known"),
            array(*(F.sum(n * col("features")[i]) for i in range(self.rank))).alias(
                "entity_features"
            ),
        )
        sites = self.sites.withColumnRenamed("features", "site_features")
        n_scored = when(col("site_features").isNotNull(), col("n_known")).otherwise(0)
        return join_lookup(captures, sites, SITE_KEYS, "left").select(
            "capture_id",
            *SITE_KEYS,
            "n_mentions",
            n_scored.alias("n_scored"),
            _prediction(self.rank).alias("score_sum"),
        )

    def coverage(self, ratings: DataFrame) -> DataFrame:
        """Return scoring coverage and MSE per label, plus a grand total row with a null label."""
        scored = self._with_vectors(ratings, "left").select("*", _prediction(self.rank))
        counts = {
            "n_ratings": F.count("*"),
            "n_scored": F.count("prediction"),
            "n_unknown_site": count_if(col("site_features").isNull()),
            "n_unknown_entity": count_if(col("entity_features").isNull()),
        }
        label_stats = scored.groupBy("label").agg(
            *(count.alias(name) for name, count in counts.items()),
            F.sum(squared_error()).alias("errors"),
        )
        # A row of zeros ensures the grand total row exists even when the input is empty.
        zero_row = ratings.sparkSession.range(1).select(
            *(lit(0).alias(name) for name in counts)
        )
        rollup_rows = label_stats.withColumn(
            "label", explode(array("label", lit(None)))
        )
        grouped = rollup_rows.unionByName(zero_row, allowMissingColumns=True).groupBy(
            "label"
        )
        mse = try_divide(F.sum("errors"), F.sum("n_scored")).alias("mse")
        return grouped.agg(*(F.sum(name).alias(name) for name in counts), mse)

    def _with_vectors(self, df: DataFrame, how: str) -> DataFrame:
        sites = self.sites.select(*SITE_KEYS, col("features").alias("site_features"))
        entities = self.entities.select(
            *ENTITY_KEYS, col("features").alias("entity_features")
        )
        # Join the larger entity table first, so that its shuffle doesn't include the site vectors.
        return join_lookup(
            join_lookup(df, entities, ENTITY_KEYS, how), sites, SITE_KEYS, how
        )


def squared_error() -> Column:
    """Return the squared residual of a scored rating."""
    return (col("n") - col("prediction")) ** 2


@reused
def _prediction(rank: int) -> Column:
    return dot(col("site_features"), col("entity_features"), rank).alias("prediction")
