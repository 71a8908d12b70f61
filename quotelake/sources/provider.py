"""Fetch bars from a quote provider on the executors.

The engine does not ship a provider client. A caller passes a function that,
given a list of symbols, a period and an interval, returns their bars as a
pandas frame of the tidy shape (ticker, date, open, high, low, close,
volume); columns it lacks are filled with nulls and extra ones dropped. The
symbol table is spread over ``fetch_tasks`` tasks by symbol; each task calls
the provider once per Arrow batch of its share (up to
``spark.sql.execution.arrow.maxRecordsPerBatch`` symbols), and the calls
run in parallel across executors. Rows come back through Arrow batches; no
symbol list or bar set passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from quotelake.schemas import MEASURES, TIDY

Provider = Callable[[list[str], str, str], "pd.DataFrame | None"]


def _conform(frame: pd.DataFrame) -> pd.DataFrame:
    """The provider's frame in the tidy shape: fixed columns, typed."""
    out = pd.DataFrame(index=frame.index)
    out["ticker"] = frame["ticker"].astype("string") if "ticker" in frame else None
    out["date"] = pd.to_datetime(frame["date"]).dt.date if "date" in frame else None
    for m in MEASURES:
        out[m] = pd.to_numeric(frame[m], errors="coerce").astype("float64") if m in frame else float("nan")
    return out


def fetch_bars(
    symbols: DataFrame,
    provider: Provider,
    period: str = "1mo",
    interval: str = "1d",
    fetch_tasks: int = 8,
) -> DataFrame:
    """Tidy bars of every distinct symbol in ``symbols.ticker``.

    A provider that returns nothing (no data for the symbols) contributes no
    rows, so an empty result is a table with no rows, not an error.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted = batch["ticker"].dropna().tolist()
            if not wanted:
                continue
            got = provider(wanted, period, interval)
            if got is not None and len(got):
                yield _conform(got)

    return (
        symbols.select("ticker")
        .where("ticker IS NOT NULL")
        .distinct()
        .repartition(fetch_tasks, "ticker")
        .mapInPandas(fetch, TIDY)
    )
