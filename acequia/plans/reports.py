"""Table profiling reports, exported as a directory of CSV files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.numbers import decimal_number, loose_number
from acequia.operators import profiling
from acequia.operators.correlation import correlate_columns
from acequia.operators.outliers import compute_histogram, summarize_outliers
from acequia.operators.sieve import is_large
from acequia.operators.skew import key_hash
from acequia.plans.profiles import get_descriptive_columns, read_source_columns
from acequia.runtime import checkpoint_df
from acequia.sources.reports import write_reports
from acequia.sources.tables import read_table
from acequia.sources.warehouse import Warehouse

SCORECARD_COLUMNS = [
    "columna",
    "tipo",
    "n",
    "nulos",
    "pct_nulos",
    "unicos",
    "es_numerica",
]
NUM_EXAMPLE_ROWS = 5
NUM_TOP_VALUES = 20


class TableProfile:
    """Profile report sections for any DataFrame. All column statistics come from a single pass of value counts.

    A column is numeric if ``number_parser`` parses most of its values. The DataFrame is scanned several times, so
    materialize it first if it is expensive to compute.
    """

    def __init__(
        self, df: DataFrame, number_parser: profiling.NumberParser = decimal_number
    ):
        self.table, self.read = df, number_parser
        self.counts = checkpoint_df(
            profiling.value_counts(df, df.columns, by_column=is_large(df))
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Summary statistics, one row per column."""
        return checkpoint_df(
            profiling.summarize_columns(self.counts, self.table.columns)
        )

    @cached_property
    def likeness(self) -> DataFrame:
        """Numeric type detection results per column."""
        return checkpoint_df(profiling.detect_numeric_columns(self.counts, self.read))

    @cached_property
    def numbers(self) -> DataFrame:
        """Value distributions of the numeric columns."""
        return checkpoint_df(
            profiling.compute_converted_distribution(
                self.counts, self.likeness, self.read
            )
        )

    @cached_property
    def statistics(self) -> DataFrame:
        """Summary statistics, box plot values and outlier counts for the numeric columns."""
        return summarize_outliers(self.numbers, ["columna"])

    def structure(self) -> dict[str, DataFrame]:
        """Return the table shape, missing value counts and column scorecard."""
        return {
            "shape": profiling.shape(
                self.table, sorted({dtype for _, dtype in self.table.dtypes})
            ),
            "missing_values": self.summary.select("columna", "nulos", "porcentaje"),
            "scorecard": self.summary.select(*SCORECARD_COLUMNS, "validez_simple"),
        }

    def contents(self) -> dict[str, DataFrame]:
        """Return each column's description and most frequent values, plus the most duplicated rows, if any."""
        sections = {
            "description": self.summary.select(
                "columna", "non_null", "unicos", "top_value", "top_count"
            ),
            "top_values": profiling.get_top_values(
                profiling.label_nulls(self.counts), NUM_TOP_VALUES
            ),
        }
        duplicates_df = profiling.count_row_occurrences(self.table).filter(
            "_copies > 1"
        )
        examples_df = checkpoint_df(
            duplicates_df.orderBy(
                F.desc("_copies"), key_hash(self.table.columns)
            ).limit(NUM_EXAMPLE_ROWS)
        )
        return (
            sections
            if examples_df.isEmpty()
            else sections | {"repeated_rows": examples_df}
        )

    def distributions(self) -> dict[str, DataFrame]:
        """Return numeric column statistics and histograms, and bar chart data for the most informative text columns."""
        labeled_counts_df = profiling.label_nulls(self.counts)
        entropy_df = profiling.compute_entropy(
            labeled_counts_df, get_descriptive_columns(self.table)
        )
        numeric_columns_df = self.likeness.filter("converted")
        top_columns_df = profiling.rank_informative_columns(
            entropy_df.join(numeric_columns_df, "columna", "left_anti")
        ).select("columna")
        return {
            "statistics": self.statistics,
            "histograms": compute_histogram(self.numbers, ["columna"]),
            "bars": profiling.build_bar_chart_data(
                labeled_counts_df.filter(
                    F.col("columna").isin([row[0] for row in top_columns_df.collect()])
                )
            ),
        }

    def correlations(self) -> dict[str, DataFrame]:
        """Return the correlation matrix of the numeric columns, if there are at least two."""
        converted_df, numeric_columns = profiling.convert_numeric_columns(
            self.table, self.likeness, self.read
        )
        return (
            {"correlations": correlate_columns(converted_df, numeric_columns)}
            if len(numeric_columns) > 1
            else {}
        )


def export_profile(sections: dict[str, DataFrame], report_dir: str | None) -> str:
    """Write profile sections as CSV, listing the columns with the most nulls first. Return the output directory."""
    sort_orders = {
        "missing_values": [F.desc("nulos"), "columna"],
        "scorecard": [F.desc("pct_nulos"), "columna"],
        "repeated_rows": [F.desc("_copies")],
    }
    return write_reports(sections, report_dir, sort_orders)


def profile_samples_report(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Export the structure and distributions of the raw samples, and return their column scorecard."""
    profile = TableProfile(read_source_columns(spark, data_dir, "stg_new"))
    export_profile(profile.structure() | profile.distributions(), report_dir)
    return profile.summary.select(*SCORECARD_COLUMNS)


def profile_registry_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write the registry with its numeric columns converted, export its profile, and return outlier statistics."""
    registry_df = read_table(spark, data_dir, "stg_old")
    profile = TableProfile(registry_df.drop("seq"), loose_number)
    Warehouse(spark, root).replace(
        "registry_numeric",
        profiling.convert_numeric_columns(registry_df, profile.likeness)[0],
    )
    export_profile(profile.structure() | profile.correlations(), report_dir)
    outliers_df = profile.statistics.select(
        "columna", "umbral_bajo", "umbral_alto", "outliers_iqr", "outliers_z"
    )
    return profile.likeness.join(outliers_df, "columna", "left")


def profile_api_report(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Export the structure and contents of the API records, and return per-column statistics."""
    profile = TableProfile(read_source_columns(spark, data_dir, "stg_api"))
    export_profile(profile.structure() | profile.contents(), report_dir)
    return profile.summary.select(
        "columna", "non_null", "nulos", "porcentaje", "unicos", "top_value", "top_count"
    )
