"""Parse raw price files: CSV text with a header, two metadata lines and one line per day.

Column order varies between files, so each file is loaded as one row with its text in ``body``. A file
holds a single stock's history, so it can be cleaned with array functions, without a shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, with_columns_evaluated_once
from riskloom.functions.numbers import is_finite, parse_decimal, parse_iso_date
from riskloom.functions.sql import array_of, literal, struct_of
from riskloom.vocabulary import PRICE_VALUES

# Column headers of a raw price file. The date column is labeled "Price".
DATE_HEADER = "Price"
VALUE_HEADERS = dict(
    zip(PRICE_VALUES, ("Open", "High", "Low", "Close", "Adj Close", "Volume"))
)
REQUIRED_LANDING_HEADERS = ("Open", "High", "Low", "Close", "Volume")
HEADER_LINE_COUNT = 3


def ticker_to_stock(ticker: str) -> str:
    """Build a SQL expression for the filename-safe stock name: the ticker with dots replaced by underscores."""
    return f"replace({ticker}, '.', '_')"


def get_latest_usable_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return one row per ticker with its download counts and the metadata and ``body`` of its latest usable download.

    A download is usable if it has the required price headers and at least one data line. The metadata
    and body are null for tickers with no usable download.
    """
    is_usable = f"{_has_headers(REQUIRED_LANDING_HEADERS)} AND size(data_lines) > 0"
    candidates_df = with_columns_evaluated_once(
        _with_lines(downloads_df),
        offer=f"IF({is_usable}, struct(fetched_at, download_id, body), NULL)",
    )
    latest_df = aggregate(
        candidates_df,
        ["ticker"],
        "count(*) AS n_downloads",
        "count_if(offer IS NULL) AS n_rejected",
        "max(offer) AS offer",
    ).selectExpr(
        "ticker", "n_downloads", "n_rejected", "offer.download_id", "offer.body"
    )
    first_fields = "transform(data_lines, line -> substring_index(line, ',', 1))"
    dated_df = with_columns(
        _with_lines(latest_df),
        dates=f"transform({first_fields}, cell -> {parse_iso_date('cell')})",
    )
    return dated_df.selectExpr(
        "ticker",
        f"concat({ticker_to_stock('ticker')}, '.csv') AS file_name",
        "n_downloads",
        "n_rejected",
        "download_id",
        "bigint(array_size(data_lines)) AS n_lines",
        "array_size(header) - 1 AS n_columns",
        "array_min(dates) AS first_date",
        "array_max(dates) AS last_date",
        "body",
    )


def parse_price_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``body``, replacing it with cleaned ``bars``, a ``file_status`` and row counts.

    Lines without a valid date and six finite numbers are dropped. The rest are deduplicated by date, keeping
    the first occurrence. Files that are unreadable or missing a required column get null bars and null counts.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    headers = {"trade_date": DATE_HEADER, **VALUE_HEADERS}
    comma_count = "octet_length(line) - octet_length(replace(line, ','))"
    validated_df = with_columns_evaluated_once(
        _with_lines(files_df),
        fault=f"""CASE
            WHEN coalesce(body, '') = '' OR exists(data_lines, line -> {comma_count} >= size(header)) THEN 'unreadable'
            WHEN NOT {_has_headers(headers.values())} THEN 'missing_columns' END""",
        place=struct_of(
            {
                name: f"int(array_position(header, {literal(header)})) - 1"
                for name, header in headers.items()
            }
        ),
    )

    bar_struct = struct_of(
        {
            "trade_date": parse_iso_date("get(cells, place.trade_date)"),
            "line_no": "line_no",
            **{col: parse_decimal(f"get(cells, place.{col})") for col in PRICE_VALUES},
        }
    )
    parsed_bars = f"transform(transform(data_lines, line -> split(line, ',')), (cells, line_no) -> {bar_struct})"
    is_complete = " AND ".join(
        [
            "bar.trade_date IS NOT NULL",
            *(is_finite(f"bar.{col}") for col in PRICE_VALUES),
        ]
    )
    parsed_df = with_columns_evaluated_once(
        validated_df,
        rows_in="IF(fault IS NULL, bigint(size(data_lines)), NULL)",
        usable=f"IF(fault IS NULL, sort_array(filter({parsed_bars}, bar -> {is_complete})), NULL)",
    )

    deduplicated_bars = "filter(usable, (bar, i) -> i = 0 OR bar.trade_date != get(usable, i - 1).trade_date)"
    return with_columns(parsed_df, bars=deduplicated_bars).selectExpr(
        *passthrough_cols,
        "bars",
        """coalesce(fault, CASE
            WHEN rows_in = 0 THEN 'no_rows' WHEN size(usable) = 0 THEN 'no_usable_rows' ELSE 'ok' END
        ) AS file_status""",
        "rows_in",
        "rows_in - array_size(usable) AS missing_dropped",
        "bigint(array_size(usable) - array_size(bars)) AS duplicates_dropped",
        "bigint(array_size(bars)) AS rows_out",
    )


def explode_bars(parsed_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode parsed files into one row per cleaned bar, with ``extra_exprs``, trade_date and the six value columns."""
    return (
        parsed_df.selectExpr(*extra_exprs, "inline_outer(bars)")
        .where("trade_date IS NOT NULL")
        .drop("line_no")
    )


def parse_downloaded_bars(downloads_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse all downloads into cleaned bars, each with its download_id, stock and ``extra_cols``."""
    return explode_bars(
        parse_price_files(downloads_df),
        "download_id",
        f"{ticker_to_stock('ticker')} AS stock",
        *extra_cols,
    )


def _with_lines(files_df: DataFrame) -> DataFrame:
    return with_columns(
        with_columns(files_df, lines=r"split(replace(body, '\r\n', '\n'), '\n')"),
        header="split(lines[0], ',')",
        data_lines=f"array_remove(slice(lines, {HEADER_LINE_COUNT + 1}, array_size(lines)), '')",
    )


def _has_headers(headers: Iterable[str]) -> str:
    return f"(array_size(array_except({array_of(headers)}, header)) = 0)"
