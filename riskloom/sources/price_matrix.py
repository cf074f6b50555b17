"""The date-by-stock price matrix, stored in tiles so that row size does not grow with the number of stocks.

Stocks are sorted by name and split into bands, and a tile holds one band's prices for one date. The
files are sorted by band, so queries for a few stocks can skip the other bands.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, when

from riskloom.errors import MissingInputError
from riskloom.operators.alignment import build_price_tiles, assign_stock_slots
from riskloom.runtime import scratch_tables
from riskloom.sources import storage
from riskloom.sources.sinks import write_json_summary, write_table
from riskloom.sources.staging import staged
from riskloom.sources.tables import read_layer
from riskloom.vocabulary import BAR_KEY

STOCKS_PER_BAND = 256

_SLOT_SCHEMA = "slot INT, stock STRING"
_TILE_SCHEMA = "band INT, trade_date DATE, n_priced BIGINT, adj_closes ARRAY<DOUBLE>"


@dataclass(frozen=True)
class PriceMatrix:
    """A tiled price matrix. A stock's prices are in band ``slot // band_stocks``, at offset ``slot % band_stocks``."""

    slots: DataFrame
    tiles: DataFrame
    band_stocks: int

    @classmethod
    def build(
        cls, bars_df: DataFrame, path: str, band_stocks: int = STOCKS_PER_BAND
    ) -> "PriceMatrix":
        """Write the matrix from the ``adj_close`` of cleaned bars, replacing any existing slots and tiles together."""
        if band_stocks < 1:
            raise ValueError("a band needs at least one stock")
        spark = bars_df.sparkSession
        with staged(
            spark, path, "{slots,tiles,matrix.json,_*}"
        ) as staging_path, scratch_tables(spark) as write_scratch:
            prices_df = write_scratch(bars_df.select(*BAR_KEY, "adj_close"))
            slots_df = write_table(
                assign_stock_slots(prices_df), f"{staging_path}/slots"
            )
            write_table(
                build_price_tiles(prices_df, slots_df, band_stocks).orderBy(
                    "band", "trade_date"
                ),
                f"{staging_path}/tiles",
            )
            write_json_summary(
                spark, f"{staging_path}/matrix.json", {"band_stocks": band_stocks}
            )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceMatrix":
        """Load a previously built matrix."""
        metadata_json = storage.read_text(spark, f"{path}/matrix.json")
        if metadata_json is None:
            raise MissingInputError(f"there is no price matrix at {path}")
        slots_df = read_layer(spark, f"{path}/slots", _SLOT_SCHEMA)
        tiles_df = read_layer(spark, f"{path}/tiles", _TILE_SCHEMA)
        return cls(slots_df, tiles_df, **json.loads(metadata_json))

    def columns(self, stocks: Sequence[str]) -> DataFrame:
        """Pivot to ``trade_date`` and one column per requested stock, for dates on which any of them has a price."""
        slot_by_stock = dict(
            self.slots.where(col("stock").isin(*stocks))
            .select("stock", "slot")
            .collect()
        )
        if not stocks or slot_by_stock.keys() != set(stocks):
            raise MissingInputError(
                f"name stocks that the matrix has; it lacks {sorted(set(stocks) - slot_by_stock.keys())}"
            )
        positions = {
            stock: divmod(slot_by_stock[stock], self.band_stocks) for stock in stocks
        }
        price_cols = [
            when(col("band") == band, get("adj_closes", offset))
            for band, offset in positions.values()
        ]
        tiles_df = self.tiles.where(
            col("band").isin({band for band, _ in positions.values()})
        )
        by_date = tiles_df.where(coalesce(*price_cols).isNotNull()).groupBy(
            "trade_date"
        )
        return by_date.agg(
            *(
                F.max(price_col).alias(stock)
                for stock, price_col in zip(positions, price_cols)
            )
        )

    def bars(self) -> DataFrame:
        """Unpivot the matrix to long format: one (stock, trade_date, adj_close) row per price."""
        exploded_df = self.tiles.selectExpr(
            "band", "trade_date", "posexplode(adj_closes) AS (seat, adj_close)"
        )
        join_condition = expr(f"slot = band * {self.band_stocks} + seat")
        return (
            exploded_df.where("adj_close IS NOT NULL")
            .join(self.slots, join_condition)
            .select(*BAR_KEY, "adj_close")
        )
