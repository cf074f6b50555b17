"""Jobs that build clean prices, features and the stock training table from downloads and the raw feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.frames import aggregate, create_local_df, with_columns
from riskloom.operators import bars, profiling
from riskloom.operators.quality import (
    CHECK_SCHEMA,
    count_rows,
    enforce_quality_checks,
    is_missing_expr,
    require_columns,
    require_numeric,
)
from riskloom.operators.timeseries import (
    CALENDAR_FEATURES,
    INDICATORS,
    PRICE_FEATURES,
    WINDOWED_INDICATORS,
)
from riskloom.plans import inputs
from riskloom.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    repartition_if_small,
)
from riskloom.sources import price_files, stock_folders
from riskloom.sources.sinks import (
    write_sorted_prices,
    write_json,
    write_json_summary,
    write_table,
)
from riskloom.sources.tables import read_table
from riskloom.vocabulary import BAR_KEY, PRICE_VALUES

_TRAINING_TABLE = "the stock training table"
_IS_WARMED_UP = " AND ".join(
    f"nanvl({name}, NULL) IS NOT NULL" for name in WINDOWED_INDICATORS
)


def price_download_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land each ticker's latest usable download, unchanged, as a file in ``raw/``.

    Returns the manifest written to ``landed/``: per ticker, the total and rejected download counts
    and the size and date range of the landed file. An invalid download never fails the run.
    """
    return land_downloads(
        read_table(spark, data_dir, "price_downloads"),
        resolve_output_dir(spark, output_dir),
    )


def price_files_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each downloaded price file into typed bars, dropping incomplete rows and duplicate dates.

    Writes ``file_prices/`` sorted by stock and date, and records how many files succeeded and failed.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    downloads_df = read_table(spark, data_dir, "price_downloads")
    parsed_df = materialize(
        price_files.parse_downloaded_bars(
            repartition_if_small(downloads_df, "download_id")
        )
    )
    prices_df = write_table(
        parsed_df.orderBy(*BAR_KEY, "download_id"), f"{base_dir}/file_prices"
    )
    n_files, n_succeeded = run_concurrently(
        spark, downloads_df.count, prices_df.select("download_id").distinct().count
    )
    write_json_summary(
        spark,
        f"{base_dir}/file_prices.json",
        {"succeeded": n_succeeded, "failed": n_files - n_succeeded},
    )
    return prices_df


def price_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse status and the retained and dropped row counts for each downloaded file."""
    parsed_df = price_files.parse_price_files(
        repartition_if_small(
            read_table(spark, data_dir, "price_downloads"), "download_id"
        )
    )
    return parsed_df.drop("fetched_at", "bars")


def price_bars_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed to the first complete bar per stock and date, and write it sorted to ``clean_bars/``."""
    return write_sorted_prices(
        inputs.clean_bars(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/clean_bars",
    )


def price_bars_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all quality checks on the raw feed, and publish it as ``checked_bars/`` only if every one passes."""
    feed_df = read_table(spark, data_dir, "price_bars")
    checks = bars.run_feed_checks(feed_df).collect()
    if all(check.passed for check in checks):
        write_table(feed_df, f"{resolve_output_dir(spark, output_dir)}/checked_bars")
    return create_local_df(spark, checks, CHECK_SCHEMA)


def price_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stock's incomplete, duplicate and retained feed rows, with the retained date range."""
    return bars.summarize_history_coverage(read_table(spark, data_dir, "price_bars"))


def price_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder_per_stock: bool = False,
) -> DataFrame:
    """Compute the stock model features: returns, moving averages, volatility and calendar fields.

    A stock's rows start at its 50th bar, when all windows are full. Overwrites ``price_features/``,
    storing each stock's rows contiguously in one file, sorted by date. A file can hold several stocks
    unless ``folder_per_stock`` is set, which partitions the output by stock.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/price_features"
    return write_table(
        inputs.load_price_features(spark, data_dir),
        path,
        *(["stock"] if folder_per_stock else []),
    )


def price_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each price feature (counts, mean, stddev, min, max, exact quartiles) to catch implausible values."""
    return profiling.describe(
        materialize(inputs.load_price_features(spark, data_dir).drop(*BAR_KEY)),
        PRICE_FEATURES,
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the prices and indicators of the feature table in one pass, using approximate quartiles."""
    return profiling.approx_quartiles(
        inputs.load_price_features(spark, data_dir), (*PRICE_VALUES, *INDICATORS)
    )


@inputs.empty_on_insufficient_data(
    "not_empty",
    schema="stock STRING, n_rows BIGINT, first_date DATE, last_date DATE, n_missing BIGINT, "
    "table_stocks BIGINT, table_rows BIGINT",
)
def stock_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop_columns: Sequence[str] = (),
    features_dir: str | None = None,
) -> DataFrame:
    """Write a feature file per stock, merge the files into a validated training table, and summarise it by stock.

    If ``features_dir`` is set, the Parquet files in that directory are merged instead. Unreadable
    files are skipped and listed in ``unreadable_feature_files/``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    if features_dir:
        _, files = stock_folders.discover_files(spark, features_dir, ".parquet")
        features_df = stock_folders.parse_stock_files(files, _feature_schema())
    else:
        features_dir = f"{base_dir}/feature_files"
        saved_files_df = stock_folders.save_stock_files(
            inputs.load_price_features(spark, data_dir), features_dir
        )
        manifest_df = repartition_if_small(
            write_table(saved_files_df, f"{base_dir}/feature_file_list"), "file_name"
        )
        features_df = stock_folders.load_stock_files(
            manifest_df, features_dir, _feature_schema()
        )
    readable_df = _report_read_errors(features_df, base_dir).where("read_error IS NULL")
    training_df = publish_training_table(
        readable_df.drop("read_error", *drop_columns), f"{base_dir}/stock_training"
    )

    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in training_df.columns)
    summary_df = aggregate(
        training_df,
        ["stock"],
        "count(*) AS n_rows",
        "min(trade_date) AS first_date",
        "max(trade_date) AS last_date",
        f"sum({null_count_expr}) AS n_missing",
    )
    totals_col = summary_df.selectExpr(
        "struct(count(*) AS table_stocks, sum(n_rows) AS table_rows)"
    ).scalar()
    return summary_df.withColumn("totals", totals_col).selectExpr(
        *summary_df.columns, "totals.*"
    )


def feature_files_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge per-stock feature CSV files into a validated training table and report on each file.

    ``data_dir`` is the directory of CSV files, which are not modified. Malformed files are skipped and listed
    in ``unreadable_feature_files/``. The report is written to ``feature_file_report/``. Rows after the
    warm-up period are written to ``stock_training/`` if there are any and all checks pass.
    """
    base_dir, (listing_df, files) = resolve_output_dir(
        spark, output_dir
    ), stock_folders.discover_files(spark, data_dir, ".csv")
    features_df = with_columns(
        _report_read_errors(
            stock_folders.parse_stock_files(files, _feature_schema()), base_dir
        ),
        is_warm=_IS_WARMED_UP,
    )
    stocks_df = listing_df.selectExpr(
        "left(file_name, length(file_name) - length('.csv')) AS stock"
    )
    stat_exprs = {
        "rows_in": "count(is_warm)",
        "warmup_dropped": "count_if(NOT is_warm)",
        "rows_out": "count_if(is_warm)",
        "first_date": "min(trade_date) FILTER (WHERE is_warm)",
        "last_date": "max(trade_date) FILTER (WHERE is_warm)",
        "mean_volatility": "avg(rolling_volatility) FILTER (WHERE is_warm)",
    }
    file_stats_df = aggregate(
        features_df.unionByName(stocks_df, allowMissingColumns=True),
        ["stock"],
        "count(read_error) = 0 AS accepted",
        *(
            f"IF(count(read_error) = 0, {expr}, NULL) AS {name}"
            for name, expr in stat_exprs.items()
        ),
    )
    report_df = write_table(file_stats_df, f"{base_dir}/feature_file_report")
    if not report_df.where("rows_out > 0").isEmpty():
        publish_training_table(
            features_df.where("is_warm").drop("read_error", "is_warm"),
            f"{base_dir}/stock_training",
        )
    return report_df


def land_downloads(downloads_df: DataFrame, base_dir: str) -> DataFrame:
    """Save each ticker's latest usable download to ``base_dir/raw`` and list all tickers in ``base_dir/landed``."""
    latest_df = price_files.get_latest_usable_downloads(downloads_df)
    return write_table(
        stock_folders.save_raw_files(latest_df, f"{base_dir}/raw"), f"{base_dir}/landed"
    )


def publish_training_table(features_df: DataFrame, path: str) -> DataFrame:
    """Drop warm-up rows, validate the rest, and write them sorted by stock and date if all checks pass."""
    require_columns(features_df, BAR_KEY, _TRAINING_TABLE)
    training_df = features_df.dropna(
        subset=[name for name in WINDOWED_INDICATORS if name in features_df.columns]
    )
    check_training_table(training_df)
    return write_sorted_prices(training_df, path)


def check_training_table(rows: DataFrame) -> None:
    """Raise if the table is empty or has non-numeric features, missing values, null dates or duplicate keys."""
    feature_cols = [name for name in rows.columns if name not in BAR_KEY]
    require_numeric(rows, feature_cols, _TRAINING_TABLE)
    has_missing_expr = " OR ".join(
        is_missing_expr(rows, name) for name in ("stock", *feature_cols)
    )
    counts = count_rows(
        rows, {"gaps": has_missing_expr, "undated": "trade_date IS NULL"}, BAR_KEY
    )
    enforce_quality_checks(
        _TRAINING_TABLE,
        not_empty=counts["n_rows"] == 0,
        no_missing_values=counts["gaps"],
        valid_dates=counts["undated"],
        no_duplicate_keys=counts["n_repeats"],
    )


def _feature_schema() -> StructType:
    feature_fields = (
        f"{name} {'INT' if name in CALENDAR_FEATURES else 'DOUBLE'}"
        for name in PRICE_FEATURES
    )
    return StructType.fromDDL(", ".join(["trade_date DATE", *feature_fields]))


def _report_read_errors(rows: DataFrame, base_dir: str) -> DataFrame:
    """Write a report of rows with a ``read_error`` under ``base_dir`` and return all rows, materialized."""
    rows = materialize(rows)
    write_json(
        rows.where("read_error IS NOT NULL").select("stock", "read_error"),
        f"{base_dir}/unreadable_feature_files",
    )
    return rows


JOBS = (
    price_download_landing,
    price_files_clean,
    price_files_report,
    price_bars_clean,
    price_bars_checks,
    price_history_coverage,
    price_features,
    price_feature_profile,
    approx_feature_quartiles,
    stock_training_table,
    feature_files_merge,
)
