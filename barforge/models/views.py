"""SQL definitions of the staging and metrics models, since a catalog can only persist views as SQL."""

from barforge.functions.indicators import BAND_LENGTH, BAND_WIDTH


def build_staging_view_sql(published_table: str) -> str:
    """Return the SQL equivalent of ``layers.staging``, reading from the catalog table ``published_table``."""
    return f"""
        SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
               source AS data_source, published_at, symbol || '-' || string(trade_date) AS series_key
        FROM {published_table}
    """


def build_metrics_view_sql(staging_view: str) -> str:
    """Return the SQL equivalent of ``layers.metrics``, reading from ``staging_view``."""
    return f"""
        SELECT symbol, trade_date, close_price, sma_20, volatility, window_size,
               sma_20 + {BAND_WIDTH}D * volatility AS upper_band,
               sma_20 - {BAND_WIDTH}D * volatility AS lower_band,
               if(volatility > 0, try_divide(price - lower_band, upper_band - lower_band), NULL) AS percent_b
        FROM (
            SELECT *, avg(price) OVER frame AS sma_20, stddev_pop(price) OVER frame AS volatility,
                   count(*) OVER frame AS window_size
            FROM (SELECT *, if(abs(close_price) < double('inf'), close_price, NULL) AS price FROM {staging_view})
            WINDOW frame AS (PARTITION BY symbol ORDER BY trade_date ROWS {BAND_LENGTH - 1} PRECEDING)
        )
        WHERE window_size = {BAND_LENGTH}
    """
