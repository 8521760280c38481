"""Missing data analysis of the manually entered intake forms, in entry order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.functions.nulls import sum_or_zero
from holdfast.operators import missingness
from holdfast.operators.reshape import get_fields
from holdfast.sources.inputs import read_table
from holdfast.sources.workspace import Workspace

# Placeholders that users enter for missing values.
MISSING_CODES = ("Unknown", "N/A", "", -99)

IMPUTED_COLUMNS = ("age", "monthly_charge")


def _read_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_forms")


def diagnose_missing_data(
    workspace: Workspace,
    df: DataFrame,
    order_by: str,
    variable: str,
    span: int,
    codes: Sequence = MISSING_CODES,
) -> DataFrame:
    """Write all missing data diagnostics for a DataFrame under `missing_data` and return the totals.

    Every column except `order_by` is profiled. Span and run statistics are computed only for `variable`.
    """
    get_fields(df, [order_by, variable])
    variables = df.drop(order_by).columns
    datasets = workspace.replace_datasets(
        "missing_data",
        {
            "runs": lambda: missingness.get_missing_runs(df, variable, order_by),
            "spans": lambda: missingness.variable_spans(df, variable, span, order_by),
            "shadow": lambda: missingness.build_shadow_matrix(df, variables, bind=True),
            "cases": lambda: missingness.case_summary(df, order_by),
            "variables": lambda: missingness.variable_summary(df, variables),
            "case_table": lambda: missingness.case_table(df, variables),
            "codes": lambda: missingness.count_missing_codes(df, codes, variables),
        },
    )
    variable_table_df = missingness.variable_table_from_summary(
        datasets["variables"], len(variables)
    )
    workspace.replace_dataset("missing_data/variable_table", variable_table_df)
    totals_df = missingness.totals_from_case_table(
        datasets["case_table"], len(variables)
    )
    return totals_df.withColumn(
        "n_coded", datasets["codes"].agg(sum_or_zero("n")).scalar()
    )


def missing_data_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "intake_forms",
    order_by: str = "row_no",
    variable: str = "age",
    span: int = 100,
) -> DataFrame:
    """Run all missing data diagnostics on a table in `data_dir`, write the results and return the totals."""
    return diagnose_missing_data(
        Workspace(spark, output_dir),
        read_table(spark, data_dir, table),
        order_by,
        variable,
        span,
    )


def missing_variable_span(
    spark: SparkSession, data_dir: str, *, variable: str = "age", span: int = 100
) -> DataFrame:
    """Return a variable's missing rate over consecutive spans of forms, to help locate outages."""
    return missingness.variable_spans(
        _read_forms(spark, data_dir), variable, span, "row_no"
    )


def missing_variable_run(
    spark: SparkSession, data_dir: str, *, variable: str = "age"
) -> DataFrame:
    """Return the runs of consecutive forms in which a variable is missing or present."""
    runs_df = missingness.get_missing_runs(
        _read_forms(spark, data_dir), variable, "row_no"
    )
    return runs_df.withColumnRenamed("starts_at", "first_row_no")


def bind_shadow_matrix(
    spark: SparkSession, data_dir: str, *, only_missing: bool = False
) -> DataFrame:
    """Return the forms with a missing value indicator (shadow column) for each variable."""
    forms_df = _read_forms(spark, data_dir)
    return missingness.build_shadow_matrix(
        forms_df, forms_df.drop("row_no").columns, bind=True, only_missing=only_missing
    )


def missing_scan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing value placeholders in each column of the customer extract and the intake forms."""

    def count_codes(table_name: str) -> DataFrame:
        counts_df = missingness.count_missing_codes(
            read_table(spark, data_dir, table_name).drop("row_no"), MISSING_CODES
        )
        return counts_df.select(lit(table_name).alias("table_name"), "*")

    return count_codes("customer_data").union(count_codes("intake_forms"))


def _impute_pair(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    forms_df = _read_forms(spark, data_dir).select("row_no", *IMPUTED_COLUMNS)
    return missingness.impute(forms_df, IMPUTED_COLUMNS, strategy)


def impute_pair_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing age and monthly charge with each column's mean and flag the imputed rows."""
    return _impute_pair(spark, data_dir, "mean")


def impute_pair_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing age and monthly charge with each column's exact median and flag the imputed rows."""
    return _impute_pair(spark, data_dir, "median")
