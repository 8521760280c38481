"""Entry point that builds the warehouse models in dependency order, validates them and reports their status."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import PUBLISHED_THRESHOLD
from holdfast.operators.checks import Check
from holdfast.plans.quality import suites
from holdfast.plans.warehouse import tables
from holdfast.sources.inputs import read_customers, read_scores, create_small_df
from holdfast.sources.workspace import Workspace


@dataclass(frozen=True)
class _Model:
    table: str
    build: Callable[[], DataFrame]
    upstream: Sequence[str] = ()
    checks: Sequence[Check] = ()

    @property
    def name(self) -> str:
        return self.table.split(".")[1]


class ModelResult(NamedTuple):
    model: str
    row_count: int | None
    failed_checks: int | None
    status: str


def _define_models(
    workspace: Workspace, data_dir: str, threshold: float
) -> list[_Model]:
    """Return the models in build order, each listing its direct and transitive upstream dependencies."""
    spark = workspace.spark

    def build_services() -> DataFrame:
        workspace.attach_table(tables.GOLD)
        return tables.publish_services(workspace)

    return [
        _Model(
            tables.SILVER,
            lambda: tables.write_silver(workspace, read_customers(spark, data_dir)),
            checks=suites.customer_checks(),
        ),
        _Model(
            tables.GOLD,
            lambda: tables.write_gold(workspace, workspace.table(tables.SILVER)),
            [tables.SILVER],
        ),
        _Model(tables.SERVICES, build_services, [tables.SILVER, tables.GOLD]),
        _Model(
            tables.AT_RISK,
            lambda: tables.write_at_risk(
                workspace, read_scores(spark, data_dir), workspace.table(tables.GOLD)
            ),
            [tables.SILVER, tables.GOLD],
            suites.score_checks(threshold),
        ),
    ]


def _build_model(workspace: Workspace, model: _Model, strict: bool) -> ModelResult:
    is_blocked = any(
        suites.failed_last_audit(workspace, table) for table in model.upstream
    )
    if is_blocked and strict:
        return ModelResult(model.name, None, None, "skipped")
    df = model.build()
    errors = suites.audit(workspace, model.table, df, model.checks).errors
    return ModelResult(
        model.name,
        df.count(),
        len(errors),
        "failed" if errors else "blocked" if is_blocked else "ok",
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    select: Sequence[str] = (),
    strict: bool = False,
    threshold: float = PUBLISHED_THRESHOLD,
) -> DataFrame:
    """Build and validate the silver, gold and ml models, and report each one's row count, failed checks and status.

    A model is 'failed' if any of its error-level checks fails, 'blocked' if an upstream model failed, and
    otherwise 'ok'. With `strict`, blocked models are 'skipped' and left unchanged. `select` names the models to
    build; unselected upstream models and their check results are reused from a previous run in `output_dir`.
    """
    workspace = Workspace(spark, output_dir)
    models = _define_models(workspace, data_dir, threshold)
    if unknown_models := set(select) - {model.name for model in models}:
        raise KeyError(f"Unknown models: {', '.join(sorted(unknown_models))}")
    results = [
        _build_model(workspace, model, strict)
        for model in models
        if not select or model.name in select
    ]
    return create_small_df(
        spark,
        results,
        "model string, row_count bigint, failed_checks int, status string",
    )
