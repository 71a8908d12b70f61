"""Declared schemas of every table the engine reads or writes.

Reading with a declared schema (instead of inference) keeps six-digit symbols
such as ``000123`` as text, types the ingest-date partition column as a date,
and lets the Parquet reader prune columns without listing footers first.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MEASURES = ["open", "high", "low", "close", "volume"]


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


# Raw zone rows as the ingest service stores them: the trading day as epoch
# seconds of UTC midnight and the ingest date as YYYY-MM-DD text.
RAW_STORED = _fields(
    ("ticker", StringType()),
    ("date", LongType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("data_ingestao", StringType()),
)

# Raw zone as this engine writes it: the ingest date lives in the folder name
# only (``data_ingestao=YYYY-MM-DD``) and is read back as a date.
RAW_ZONE = _fields(
    ("ticker", StringType()),
    ("date", LongType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("data_ingestao", DateType()),
)

# Refined daily table. Column names are the published data contract.
REFINED = _fields(
    ("ticker", StringType()),
    ("data_referencia", DateType()),
    ("data_ingestao", DateType()),
    ("preco_fechamento", DoubleType()),
    ("volume_total_dia", DoubleType()),
    ("maxima_dia", DoubleType()),
    ("minima_dia", DoubleType()),
    ("media_movel_fechamento", DoubleType()),
)
REFINED_COLUMNS = [f.name for f in REFINED.fields]
REFINED_PARTITIONS = ["data_ingestao", "ticker"]

# Tidy bars: one row per symbol and bar, the shape every provider feed is
# conformed to before it is stamped and stored.
TIDY = _fields(
    ("ticker", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
)

# Current daily bars: one row per symbol and trading day.
DAILY_BARS = _fields(
    ("ticker", StringType()),
    ("day", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("ingest_date", DateType()),
)

INGEST_REQUESTS = _fields(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("tickers", StringType()),
    ("ticker_list", ArrayType(StringType(), True)),
    ("ingest_date", StringType()),
    ("period", StringType()),
    ("interval", StringType()),
    ("source", StringType()),
    ("bucket", StringType()),
)

FLAT_QUOTES = _fields(
    ("download_id", LongType()),
    ("date", StringType()),
    ("datetime", StringType()),
    ("open", StringType()),
    ("high", StringType()),
    ("low", StringType()),
    ("close", StringType()),
    ("adj_close", StringType()),
    ("volume", StringType()),
    ("dividends", StringType()),
    ("stock_splits", StringType()),
)

QUOTE_STRUCT = _fields(
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", DoubleType()),
)

# Column name of each watched symbol in the wide downloads, and the symbol it
# stands for (lower case, caret dropped, '.' and '=' written as '_').
WATCHED_SYMBOLS = {
    "qavr3_sa": "QAVR3.SA",
    "tixb4_sa": "TIXB4.SA",
    "zemo3_sa": "ZEMO3.SA",
    "vuka11_sa": "VUKA11.SA",
    "jopt3_sa": "JOPT3.SA",
    "wrxe6_sa": "WRXE6.SA",
    "iqbx": "^IQBX",
    "qzybrl_x": "QZYBRL=X",
}

WIDE_QUOTES = StructType(
    [
        StructField("download_id", LongType(), True),
        StructField("date", TimestampNTZType(), True),
    ]
    + [StructField(name, QUOTE_STRUCT, True) for name in WATCHED_SYMBOLS]
)

INTRADAY_BARS = _fields(
    ("download_id", LongType()),
    ("ticker", StringType()),
    ("Datetime", TimestampNTZType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", LongType()),
)

# Schemas of the tables a data folder holds, by table name.
TABLES = {
    "raw_bars": RAW_STORED,
    "ingest_requests": INGEST_REQUESTS,
    "flat_quotes": FLAT_QUOTES,
    "wide_quotes": WIDE_QUOTES,
    "intraday_bars": INTRADAY_BARS,
}
