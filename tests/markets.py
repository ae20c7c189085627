"""Builders for small market data test tables. All symbols, companies and prices are synthetic."""

import itertools
import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.schema import BAR_FIELDS, CORPORATE_ACTIONS

_TIMESTAMP = pa.timestamp("us")
_BAR_FIELD_TYPES = dict.fromkeys(BAR_FIELDS, pa.float64())
_TABLE_COLUMN_TYPES = {
    "daily_bars": {
        "bar_id": pa.int64(),
        "run_id": pa.int64(),
        "symbol": pa.string(),
        "trade_date": pa.date32(),
        **_BAR_FIELD_TYPES,
        **dict.fromkeys(CORPORATE_ACTIONS, pa.float64()),
        "fetched_at": _TIMESTAMP,
    },
    "stored_bars": {
        "row_id": pa.int64(),
        "trade_date": _TIMESTAMP,
        "company": pa.string(),
        **_BAR_FIELD_TYPES,
        "created_at": _TIMESTAMP,
    },
    "fetch_runs": {
        "run_id": pa.int64(),
        "watchlist_id": pa.int64(),
        "tickers": pa.list_(pa.string()),
        "lookback": pa.string(),
        "started_at": _TIMESTAMP,
        "attempt": pa.int32(),
    },
    "wide_bars": {
        "download_id": pa.int64(),
        "trade_date": pa.date32(),
        "fetched_at": _TIMESTAMP,
        **dict.fromkeys(("old", "new", "b.b", "stray"), pa.struct(_BAR_FIELD_TYPES)),
    },
    "bar_files": {
        "file_id": pa.int64(),
        "symbol": pa.string(),
        "fetched_at": _TIMESTAMP,
        "csv_text": pa.string(),
    },
    "bar_messages": {
        "message_id": pa.int64(),
        "sent_at": _TIMESTAMP,
        "payload": pa.string(),
    },
    "listings": dict.fromkeys(("symbol", "company", "sector"), pa.string()),
    "market_days": {"trade_date": pa.date32()},
    "events": {
        "event_id": pa.int64(),
        "ts": _TIMESTAMP,
        "event_type": pa.string(),
        "value": pa.float64(),
    },
}

INVALID_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -3.0)
LONG_NAME = "x" * 51
LISTINGS = {
    "HOT": ("hot stuff", "energy"),
    "TWIN": ("twin", "energy"),
    "OLD": ("renamed", "retail"),
    "NEW": ("renamed", None),
    "B.B": ('b, "b" & sons ', "retail"),
    "FLAT": ("flat", "retail"),
    "ONE": ("one day", "energy"),
    "SPLIT": (LONG_NAME, "mining"),
    "Ａ": ("\U0001d54f" * 50, "mining"),
    "\U0001d538": ("ünï", None),
    "Hot": ("lukewarm", "energy"),
    "IDLE": ("never landed", "mining"),
}

_ids = itertools.count(2**33)


def write_tables(data_dir, **tables):
    """Append rows (dicts) as one Parquet file to each named table in ``data_dir`` and return the directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(_TABLE_COLUMN_TYPES[name])),
            table_dir / f"{next(_ids)}.parquet",
        )
    return str(data_dir)


def write_in_parts(data_dir, parts, **tables):
    """Like ``write_tables``, but split each table round-robin into ``parts`` files for a stream to read one by one."""
    for part in range(parts):
        write_tables(
            data_dir, **{name: rows[part::parts] for name, rows in tables.items()}
        )
    return str(data_dir)


def read_rows(data_dir, name):
    """Read a table's rows as dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def weekdays(start_date, count):
    days = (start_date + timedelta(days=offset) for offset in itertools.count())
    return list(itertools.islice((day for day in days if day.weekday() < 5), count))


def listing_rows(listings):
    return [
        {"symbol": symbol, "company": company, "sector": sector}
        for symbol, (company, sector) in listings.items()
    ]


def make_landed_row(
    symbol, day, close, fetched_at=datetime(2025, 6, 2, 8), **overrides
):
    """Build a landed row with plausible open, high and low prices derived from ``close``."""
    prices = (
        {
            "open_price": close * 0.995,
            "high_price": close * 1.01,
            "low_price": close * 0.98,
        }
        if close
        else {}
    )
    row = {
        "bar_id": next(_ids),
        "run_id": 1,
        "symbol": symbol,
        "trade_date": day,
        "fetched_at": fetched_at,
    }
    return {**row, **prices, "close_price": close, "volume": 1000.0, **overrides}


def make_series_rows(symbol, days, returns, first_close=100.0):
    """Build landed rows whose closes follow the given percentage returns, starting on the second day."""
    closes = itertools.accumulate(
        returns,
        lambda close, return_pct: close * (1 + return_pct / 100),
        initial=first_close,
    )
    return [
        make_landed_row(symbol, day, float(close)) for day, close in zip(days, closes)
    ]


def _generate_histories(rng, days):
    """Generate ground-truth bars by symbol and date. Closes are whole cents, so means often hit half-cent ties."""
    market_returns = {day: rng.gauss(0, 1.5) for day in days}
    days_by_symbol = {
        "HOT": days,
        "TWIN": days[20:],
        "OLD": days[:70],
        "NEW": days[64:],
        "B.B": days[30:110],
        "FLAT": days[40:90],
        "ONE": days[50:51],
        "SPLIT": days[10:],
        "Ａ": days[60:],
        "\U0001d538": days[60:],
        " hot": days[100:],
        "STRAY": days[45:],
        "": days[-3:],
    }
    histories = {}
    for symbol, symbol_days in days_by_symbol.items():
        close, bars = rng.uniform(20, 200), {}
        for index, day in enumerate(symbol_days):
            split_ratio = (
                {30: 2.0, 60: 0.2, 90: 4.0}.get(index, 1) if symbol == "SPLIT" else 1
            )
            halted = symbol == "FLAT" or (symbol == "TWIN" and index % 40 in (7, 8, 9))
            return_pct = (
                0
                if halted
                else market_returns[day] * (symbol != "STRAY") + rng.gauss(0, 0.9)
            )
            open_price = round(
                close / split_ratio * (1 + (0 if halted else rng.gauss(0, 0.02))), 2
            )
            close = round(close / split_ratio * (1 + return_pct / 100), 2)
            bars[day] = {
                "open_price": open_price,
                "high_price": max(open_price, close)
                + (0 if halted else rng.randrange(60) / 100),
                "low_price": min(open_price, close)
                - (0 if halted else rng.randrange(60) / 200),
                "close_price": close,
                "volume": (
                    0.0
                    if halted
                    else rng.choice((1, 1, 1, 1, 9)) * rng.randrange(1000, 3000) / 4
                ),
                "dividends": 0.4 if index % 45 == 44 else 0.0,
                "stock_splits": split_ratio if split_ratio in (2.0, 0.2) else 0.0,
            }
        histories[symbol] = bars
    return histories


def _perturb_bar(rng, bar):
    """Simulate a downloaded copy of a bar: usually unchanged, occasionally revised, incomplete or invalid."""
    bar = dict(bar)
    random_value = rng.random()
    if random_value < 0.12:
        bar[rng.choice(list(bar))] = rng.choice(INVALID_VALUES)
    elif random_value < 0.14:
        bar = dict.fromkeys(bar, rng.choice((None, math.nan)))
    elif random_value < 0.16:
        bar["high_price"], bar["low_price"] = bar["low_price"], bar["high_price"]
    elif random_value < 0.22 and bar["volume"]:
        bar["close_price"] = round(bar["close_price"] + 0.05, 2)
    return bar


def _generate_runs(rng, histories):
    lookbacks = (
        "5d",
        "1mo",
        "3mo",
        "1y",
        "999y",
        "ytd",
        "max",
        None,
        "0d",
        "05d",
        "5D",
        " 5d",
        "5d\n",
        "1000d",
        "",
    )
    start_times = (
        datetime(2024, 3, 31, 8),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 2, 29, 23, 58),
    )
    runs = []
    for index in range(18):
        tickers = [
            "HOT",
            *rng.sample(list(histories), 6),
            *rng.sample([None, "HOT", "IDLE", "NOPE"], 2),
        ]
        runs.append(
            {
                "run_id": 2**40 + index,
                "watchlist_id": index % 4,
                "tickers": [] if index == 5 else tickers,
                "lookback": lookbacks[index % len(lookbacks)],
                "started_at": start_times[index % 3]
                + timedelta(days=index // 3 % 2, minutes=5 * (index // 6)),
                "attempt": 1 + index // 6,
            }
        )
    return runs


def _generate_landed_rows(rng, histories, runs):
    rows = []
    unknown_run = {**runs[1], "run_id": 7, "tickers": list(histories)}
    for run in (*runs[:-1], unknown_run):
        unrequested_symbol = rng.choice(list(histories))
        for symbol in dict.fromkeys(
            name for name in (*run["tickers"], unrequested_symbol) if name in histories
        ):
            fetched_at = run["started_at"] + timedelta(
                seconds=rng.choice((0, 40, 300, 301, 3600))
            )
            days = list(histories[symbol])
            # The latest downloads look back only a few weeks, so they do not touch the previous year.
            lookback_days = (
                25
                if fetched_at.month == 4
                else len(days) if symbol == "HOT" or run is unknown_run else 30
            )
            for day in days[-lookback_days:]:
                if rng.random() < 0.97:
                    bar = _perturb_bar(rng, histories[symbol][day])
                    rows.append(
                        make_landed_row(
                            symbol, day, None, fetched_at, run_id=run["run_id"], **bar
                        )
                    )
    rows += [
        make_landed_row("HOT", day, 12.5, datetime(2024, 3, 1))
        for day in (date(2001, 5, 7), date(2023, 12, 30))
    ]
    ids = [row["bar_id"] for row in rows]
    rng.shuffle(ids)
    rows = [{**row, "bar_id": bar_id} for row, bar_id in zip(rows, ids)]
    rows += rng.sample(rows, 150)
    rng.shuffle(rows)
    return rows


def _generate_stored_rows(rng, histories):
    rows = []
    for symbol in ("HOT", "HOT", "HOT", "OLD", "B.B", "STRAY", "Hot"):
        company = LISTINGS.get(symbol, (None,))[0]
        for day, bar in list(histories.get(symbol, histories["TWIN"]).items())[
            : rng.randrange(50, 100)
        ]:
            fields = {
                name: value
                for name, value in _perturb_bar(rng, bar).items()
                if name in BAR_FIELDS
            }
            created_at = rng.choice((None, datetime(2024, 1, 20, rng.randrange(24))))
            trade_timestamp = datetime.combine(day, time(rng.choice((0, 0, 5, 23))))
            rows.append(
                {
                    "trade_date": trade_timestamp,
                    "company": company,
                    "created_at": created_at,
                    **fields,
                }
            )
    rows.append(
        {"trade_date": datetime(2010, 1, 4), "company": "gone", "close_price": math.nan}
    )
    rng.shuffle(rows)
    return [{**row, "row_id": next(_ids)} for row in rows]


def _generate_wide_rows(rng, histories, days):
    def make_bar_struct(symbol, day):
        bar = histories[symbol.upper()].get(day)
        return (
            {
                name: value
                for name, value in _perturb_bar(rng, bar).items()
                if name in BAR_FIELDS
            }
            if bar
            else None
        )

    rows = [
        {
            "download_id": download_id,
            "trade_date": day,
            "fetched_at": datetime(2024, 3, 1, 8),
            **{
                symbol: make_bar_struct(symbol, day)
                for symbol in ("old", "new", "b.b", "stray")
            },
        }
        for download_id, download_days in enumerate((days, days[55:80], days[-1:]))
        for day in download_days
    ]
    return rows + rng.sample(rows, 20)


def _generate_event_rows(rng):
    rows = [
        {
            "event_id": rng.randrange(60),
            "ts": (
                None if rng.random() < 0.02 else datetime(2024, 3, 10, rng.randrange(4))
            ),
            "event_type": rng.choice(("long",) * 12 + ("Long", "", None)),
            "value": (
                rng.choice(INVALID_VALUES)
                if rng.random() < 0.05
                else rng.randrange(1, 9000) / 100
            ),
        }
        for _ in range(600)
    ]
    return rows + rows[:40]


def write_edge_case_market(data_dir, seed=1):
    """Write half a year of data for about a dozen symbols, skewed so that one has over a third of the landed rows."""
    rng = random.Random(seed)
    days = weekdays(date(2023, 9, 4), 140)
    histories = _generate_histories(rng, days)
    runs = _generate_runs(rng, histories)
    return write_in_parts(
        data_dir,
        parts=3,
        daily_bars=_generate_landed_rows(rng, histories, runs),
        fetch_runs=runs,
        listings=listing_rows(LISTINGS),
        stored_bars=_generate_stored_rows(rng, histories),
        wide_bars=_generate_wide_rows(rng, histories, days),
        market_days=[{"trade_date": day} for day in days if day != date(2023, 12, 25)],
        events=_generate_event_rows(rng),
    )
