"""A logistic regression model stored as plain data, matching the schema of the `saved_models` table.

Scoring is a single SQL expression over the customer columns, with no feature encoding, shuffle or Python UDF, so it
works on both batch and streaming DataFrames.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    lit,
    map_from_arrays,
    try_element_at,
)

from holdfast.sources.inputs import create_small_df

_SCHEMA = (
    "model_version bigint, model_name string, threshold double, intercept double, terms array<struct<"
    "feature string, source_column string, category string, mean double, scale double, coefficient double>>, "
    "null_category string"
)


class Term(NamedTuple):
    """A standardized feature: a numeric column if `category` is None, otherwise that category's one-hot indicator."""

    feature: str
    source_column: str
    category: str | None
    mean: float
    scale: float
    coefficient: float

    def effect(self, x):
        return self.coefficient * (x - self.mean) / self.scale


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression scorecard.

    `null_category` is the category imputed for null strings during training. If it is None, nulls set no indicator.
    """

    model_name: str
    threshold: float
    intercept: float
    terms: tuple[Term, ...]
    null_category: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> Self:
        terms = tuple(Term(**term.asDict()) for term in row.terms)
        return cls(
            row.model_name,
            row.threshold,
            row.intercept,
            terms,
            row.asDict().get("null_category"),
        )

    def categories(self) -> dict[str, list[str]]:
        """Return the categories that have a model term, keyed by source column."""
        categories_by_column = defaultdict(list)
        for column, category in dict.fromkeys(
            (term.source_column, term.category) for term in self.terms
        ):
            if category is not None:
                categories_by_column[column].append(category)
        return dict(categories_by_column)

    def _effect(self, column: str, categories: list[str] | None) -> Column:
        terms = [term for term in self.terms if term.source_column == column]
        if categories is None:
            return sum(term.effect(col(column)) for term in terms)

        # A column's indicator terms sum to a constant for each category, so precompute it to avoid per-row work.
        baseline = math.fsum(term.effect(0) for term in terms)
        totals = dict.fromkeys(categories, baseline)
        for term in terms:
            totals[term.category] += term.coefficient / term.scale
        effect_map = map_from_arrays(lit(categories), lit(list(totals.values())))
        return coalesce(
            try_element_at(effect_map, coalesce(column, lit(self.null_category))),
            lit(baseline),
        )

    def effects(self) -> dict[str, Column]:
        """Return each column's contribution to the log odds of churn, relative to the training set mean."""
        categories = self.categories()
        columns = dict.fromkeys(term.source_column for term in self.terms)
        return {
            column: self._effect(column, categories.get(column)) for column in columns
        }

    def score(self) -> Column:
        """Return the predicted churn probability."""
        return 1 / (1 + exp(-sum(self.effects().values(), lit(self.intercept))))

    def to_frame(self, spark: SparkSession, model_version: int) -> DataFrame:
        """Serialize the model to a single-row DataFrame that `load_latest_scorecard` can read."""
        terms = [term._asdict() for term in self.terms]
        row = (
            model_version,
            self.model_name,
            self.threshold,
            self.intercept,
            terms,
            self.null_category,
        )
        return create_small_df(spark, [row], _SCHEMA)


def load_latest_scorecard(saved_models: DataFrame) -> Scorecard:
    """Load the saved model with the highest version."""
    row = saved_models.orderBy(desc("model_version")).first()
    if row is None:
        raise LookupError("There is no saved model")
    return Scorecard.from_row(row)
