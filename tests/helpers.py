"""Small hand-built inputs for unit tests."""

import datetime as dt

BAR_SCHEMA = "ticker string, bar_date date, close double, high double, low double, open double, volume bigint"


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def wave_bars(ticker: str, n: int, start=dt.date(2021, 1, 4)):
    """A deterministic up-and-down series so every indicator gets defined."""
    rows = []
    for i, d in enumerate(weekdays(start, n)):
        close = 100 + 10 * ((i * 7) % 13) / 13 + (i % 5) - 2 + i * 0.05
        rows.append((ticker, d, round(close, 2), round(close + 1.5, 2), round(close - 1.25, 2),
                     round(close - 0.3, 2), 1000 + (i * 37) % 400))
    return rows
