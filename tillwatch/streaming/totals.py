"""Running totals per key, kept in Spark's state store with no expiry. Each micro-batch updates only its own keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LifetimeTotals:
    """Running sums of the named SQL expressions in ``terms`` per ``key``. Partial aggregation avoids hot-key skew."""

    key: str
    terms: Mapping[str, str]

    def beside(
        self, stream_df: DataFrame, history_df: DataFrame | None = None
    ) -> DataFrame:
        """Union the stream with its running totals. In update mode, this adds one totals row per key in each batch.

        The stream is scanned twice. Rows of the ``history_df`` stream contribute only to the totals.
        """
        input_df = (
            stream_df
            if history_df is None
            else stream_df.select(history_df.columns).union(history_df)
        )
        sums = F.struct(
            *(F.expr(f"sum({term}) AS {name}") for name, term in self.terms.items())
        )
        return stream_df.unionByName(
            input_df.groupBy(self.key).agg(sums.alias("_totals")),
            allowMissingColumns=True,
        )

    def only_above(
        self, combined_df: DataFrame, term_name: str, threshold: int
    ) -> DataFrame:
        """Drop totals rows unless ``term_name`` exceeds ``threshold``. Prior totals will be null for those keys."""
        return combined_df.filter(
            f"_totals IS NULL OR _totals.{term_name} > {threshold}"
        )

    def separate(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a micro-batch from ``beside`` into its data rows and each key's totals prior to the batch."""
        prior_total_exprs = (
            F.expr(
                f"sum(_totals.{name}) - sum({term}) FILTER (WHERE _totals IS NULL) AS {name}"
            )
            for name, term in self.terms.items()
        )
        return batch_df.filter("_totals IS NULL").drop("_totals"), batch_df.groupBy(
            self.key
        ).agg(*prior_total_exprs)
