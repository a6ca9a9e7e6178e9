"""Sample a corpus to match target token weights by source, language and topic simultaneously.

Targets specify only the marginals. Iterative proportional fitting (raking) scales the per-cell token
totals until all marginals match, which gives each cell its sampling probability. The corpus is read
twice: once for the totals, once to sample. It is shuffled only if there are too many cells to broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    forall,
    greatest,
    isnotnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from webentities.llm.raking import MAX_POOLED_CELLS, calibrate_sampling_rates
from webentities.llm.support.frames import unique_column_name
from webentities.operators.balance import join_lookup
from webentities.sources.workspace import materialise, materialise_steps

_MAX_BROADCAST_CELLS = 1_000_000


@dataclass(frozen=True)
class Target:
    """Relative token ``weights`` for values of a column. All other values, and null, share the weight ``rest``."""

    column: str
    weights: Mapping[str | int, float]
    rest: float = 0.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.rest, *self.weights.values())
        ):
            raise ValueError(
                f"The weights for {self.column} must be finite and not negative."
            )

    def level(self) -> Column:
        """Return the 1-based index of the row's value in ``weights``, 0 if unlisted, or null if its weight is zero."""
        values = lit([str(value) for value in self.weights]).cast("array<string>")
        index = coalesce(
            array_position(values, col(self.column).cast("string")), lit(0)
        )
        return when(self.weight(index, lit(None)) > 0, index)

    def weight(self, level: Column, n_tokens: Column) -> Column:
        """Return the level's configured weight, ignoring ``n_tokens``."""
        return lit([float(weight) for weight in (self.rest, *self.weights.values())])[
            level
        ]


@dataclass(frozen=True)
class TemperatureTarget:
    """A temperature sampling target: each value, including null, has the weight ``n_tokens ** exponent``.

    Supports high-cardinality columns, such as the hosts of a crawl.
    """

    column: str
    exponent: float = 0.7

    def level(self) -> Column:
        """Return a 64-bit hash of the row's value."""
        return xxhash64(col(self.column).cast("string"))

    def weight(self, level: Column, n_tokens: Column) -> Column:
        """Return ``n_tokens`` raised to ``exponent``, ignoring ``level``."""
        return F.pow(n_tokens, float(self.exponent))


def mix(
    documents: DataFrame,
    targets: Sequence[Target | TemperatureTarget],
    budget: float,
    seed: int = 0,
    pooled_cells: int = MAX_POOLED_CELLS,
) -> DataFrame:
    """Add each document's calibrated sampling ``probability`` and a ``selected`` flag.

    ``budget`` is the expected fraction of total ``n_tokens`` to select. Sampling is without replacement:
    a value with too few tokens for its target is selected in full, and the remaining budget is split among
    the others by weight. If targets still conflict, later ones take precedence.

    A null or negative ``n_tokens`` counts as 0, and empty input gives empty output. Sampling uses a hash of
    ``doc_id`` and ``seed``, so it is deterministic across retries, and rows in a cell with equal or null ids
    get the same result. The text is not used. Existing columns are preserved unless an output column has the same name.
    """
    if not 0 <= budget <= 1:
        raise ValueError("The budget is a share of the corpus's tokens, from 0 to 1.")
    if not targets:
        raise ValueError("A mixture needs a target.")
    levels = array(*(target.level() for target in targets))

    def compute_rates() -> DataFrame:
        tokens = F.sum(greatest("n_tokens", lit(0))).cast("double").alias("tokens")
        cells = materialise(
            documents.groupBy(levels.alias("levels")).agg(tokens), "token-totals"
        )
        n_tokens = cells.agg(F.sum("tokens")).first()[0] or 0.0
        eligible = cells.filter(forall("levels", isnotnull))
        return calibrate_sampling_rates(
            eligible,
            [target.weight for target in targets],
            budget * n_tokens,
            pooled_cells,
        )

    key_col = unique_column_name(documents, "levels")
    rate_col = unique_column_name(documents, "rate")
    rates = materialise_steps(
        documents.sparkSession, compute_rates, "mixing-rates"
    ).toDF(key_col, rate_col)
    if rates.count() <= _MAX_BROADCAST_CELLS:
        rates = broadcast(rates)
    draw = shiftrightunsigned(xxhash64(lit("mix"), lit(seed), "doc_id"), 11) / 2.0**53
    joined = join_lookup(
        documents.withColumn(key_col, levels), rates, [key_col], "left"
    )
    probability = zeroifnull(rate_col)
    return joined.withColumns(
        {"probability": probability, "selected": draw < probability}
    ).drop(key_col, rate_col)
