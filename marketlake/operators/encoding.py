"""Numeric encoding of categorical features of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from marketlake.operators.groups import balanced_lookup_join


def target_encode(
    df: DataFrame, keys: Sequence[str], label: str, prior: float, prior_weight: float
) -> DataFrame:
    """Add ``encoded``, the leave-one-out mean label of the rows with the same keys.

    The mean is smoothed towards ``prior`` as if ``prior_weight`` more rows had that label. A row's
    own label is excluded to avoid target leakage, and rows with a null label are encoded without
    affecting other rows. ``df`` is read several times, so it should be materialized.
    """
    totals = df.groupBy(*keys).agg(
        F.sum(label).alias("_label_sum"), count(label).alias("_labels")
    )
    loo_sum = col("_label_sum") - zeroifnull(label)
    loo_count = col("_labels") - col(label).isNotNull().cast("int")
    encoded = coalesce(
        (loo_sum + prior * prior_weight) / (loo_count + prior_weight), lit(prior)
    )
    return balanced_lookup_join(df, totals, keys).select(
        *df.columns, encoded.alias("encoded")
    )
