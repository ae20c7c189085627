"""Test the source readers against pure-Python reference parsers, using synthetic and often malformed input."""

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime

import pandas as pd
import pytest
from candlemill.plans.csv_ingest import ingest_csv_files
from candlemill.plans.feeds import consolidated_bars
from candlemill.schema import BAR_FIELDS, SOURCE_COLUMN_MAP
from candlemill.sinks.parquet import ParquetTable
from candlemill.sources.tables import read_table, table_path
from candlemill.streaming.bars import stream_json_ingest
from tests.compare import assert_same_rows
from tests.markets import make_landed_row, read_rows, write_tables

HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
LINE = "2024-01-02,1,2.5,.5,+2.,1e3,0,0"
INVALID_NUMBERS = (
    "-inf",
    "Infinity",
    "1e999",
    "1d",
    "0x1",
    "1 0",
    "\t1",
    "１",
    ".",
    "1e",
)

# These CSV files and the JSON payloads below are synthetic, and most are intentionally malformed.
CSV_TEXTS = (
    f"{HEADER}\n{LINE}\n",
    f"\ufeff{HEADER}\r\n{LINE}\r\n\r\n{HEADER}\r\n2024-01-03,1,2\r\n{LINE}\r",
    ' CLOSE , extra,date ,close\n 7 , x y, 2024-02-29,junk\n8,,2023-02-29,1\n \n\n9,"a,b",2024-01-02,1',
    "date,close\n"
    + "\n".join(f"2024-01-02,{cell}" for cell in ("", "NaN", "NULL", "iNf", "-1E-2")),
    "date,close\n" + "\n".join(f"2024-01-02,{cell}" for cell in INVALID_NUMBERS),
    "date,close\n"
    + "\n".join(
        f"{day},1"
        for day in ("2024-1-2", "0000-01-01", "1582-10-10", "2024-01-02T00:00", "")
    ),
    "<html>\n<h1>Too many requests</h1>",
    f"\n{HEADER}\n{LINE}",
    "date,open\n2024-01-02,1",
    f"{HEADER}\n\n",
    "",
    None,
)

BAR_KEY_JSON = '"symbol": "A", "date": "2024-01-02"'
PAYLOADS = (
    f'{{{BAR_KEY_JSON}, "open": 1, "high": 2.5e0, "low": -0.5, "close": 30.827730178833008, "volume": 12345678901234567890}}',
    f' {{{BAR_KEY_JSON}, "open": "1", "high": true, "low": null, "close": 1e999, "volume": [1], "x": {{"close": 2}}}}\n',
    '{"symbol": " \\u00fc\\"", "date": "2024-02-29", "Close": 1}',
    f'{{{BAR_KEY_JSON}, "close": 1, "close": 1}}',
    f'{{{BAR_KEY_JSON}, "close": NaN}}',
    f'{{{BAR_KEY_JSON}, "close": 01}}',
    f"{{{BAR_KEY_JSON},}}",
    f"{{{BAR_KEY_JSON}}} trailing",
    f"{{{BAR_KEY_JSON}}}]",
    f"{{{BAR_KEY_JSON}}},{{}}",
    f"[{{{BAR_KEY_JSON}}}]",
    f"{{{BAR_KEY_JSON}",
    "{'symbol': 'A'}",
    '{"symbol": 7, "date": "2024-01-02"}',
    '{"symbol": "", "date": 5}',
    '{"Symbol": "A", "date": "2024-01-02"}',
    '{"symbol": "A", "date": "2023-02-29"}',
    '{"symbol": "A", "date": 20240102}',
    '{"symbol": "A", "date": "2024-01-02\\n"}',
    "{}",
    "null",
    '"text"',
    "",
    None,
)


def parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_number(cell):
    if cell.lower() in ("", "null", "nan", "inf"):
        return None
    if set(cell) - set("0123456789+-.eE") or not math.isfinite(float(cell)):
        raise ValueError(cell)
    return float(cell)


def parse_line(header, line):
    cells = [cell.strip(" ") for cell in line.split(",")]
    if not {"date", "close"} <= set(header):
        return ["bad_header"]
    if len(cells) != len(header):
        return ["bad_width"]
    if not (day := parse_date(cells[header.index("date")])):
        return ["bad_date"]
    try:
        return [
            "ok",
            day,
            *(
                parse_number(cells[header.index(c)]) if c in header else None
                for c in SOURCE_COLUMN_MAP
            ),
        ]
    except ValueError:
        return ["bad_number"]


def parse_csv(file_id, symbol, text):
    header_line, *lines = re.split("\r?\n", (text or "").removeprefix("\ufeff"))
    header = [cell.strip(" ").lower() for cell in header_line.split(",")]
    parsed = [
        [file_id, line_no, symbol, *parse_line(header, line)]
        for line_no, line in enumerate(lines, 2)
        if line
    ]
    return [row + [None] * (12 - len(row)) for row in parsed]


def parse_payload(payload):
    def raise_invalid_json(*_):
        raise ValueError

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else raise_invalid_json()

    try:
        record = json.loads(
            payload,
            parse_constant=raise_invalid_json,
            parse_int=float,
            object_pairs_hook=require_unique_keys,
        )
    except (TypeError, ValueError):
        record = None
    if not isinstance(record, dict):
        return ["bad_json"]
    if not (isinstance(record.get("symbol"), str) and record["symbol"]):
        return ["bad_symbol"]
    if not (day := parse_date(record.get("date"))):
        return ["bad_date"]
    ohlcv = (record.get(key) for key in ("open", "high", "low", "close", "volume"))
    return [
        "ok",
        record["symbol"],
        day,
        *(v if isinstance(v, float) and math.isfinite(v) else None for v in ohlcv),
    ]


def reference_parse_messages(messages):
    parsed = {
        m["message_id"]: [m["message_id"], m["sent_at"], *parse_payload(m["payload"])]
        for m in messages
    }
    return [row + [None] * (10 - len(row)) for row in parsed.values()]


def land_csv_files(data_dir, downloads):
    write_tables(data_dir, bar_files=downloads)
    (data_dir / "csv").mkdir(exist_ok=True)
    for download in downloads:
        if download["csv_text"] is not None:
            (data_dir / "csv" / f"{download['file_id']}.csv").write_bytes(
                download["csv_text"].encode()
            )
    return str(data_dir)


def test_csv_files_are_parsed_per_line_and_ingested_exactly_once(
    spark, tmp_path, sample_dir
):
    edge_cases = [
        {"file_id": -i, "symbol": "Ü/=" * i, "csv_text": text}
        for i, text in enumerate(CSV_TEXTS)
    ]
    sample = [
        {**row, "file_id": row["file_id"] + 2**40}
        for row in read_rows(sample_dir, "bar_files")
    ]
    for downloads in (edge_cases + edge_cases[:2], sample):
        parsed_df = ingest_csv_files(
            spark, land_csv_files(tmp_path / "data", downloads), str(tmp_path / "out")
        )
        unique_files = {
            (row["file_id"], row["symbol"], row["csv_text"]) for row in downloads
        }
        assert_same_rows(
            parsed_df.collect(),
            [line for file in unique_files for line in parse_csv(*file)],
        )

    quarantined_rows = (
        ParquetTable(spark, tmp_path / "out" / "quarantine")
        .read()
        .where("file_id <= 0")
        .collect()
    )
    assert sorted(
        row.file_id for row in quarantined_rows if row.status == "empty_file"
    ) == [-11, -10, -9]
    assert (-1, "Ü/=", 5, "bad_width", "2024-01-03,1,2") in quarantined_rows


def test_late_arriving_csv_file_is_fully_ingested(spark, tmp_path):
    download = {
        "file_id": 1,
        "symbol": "A",
        "csv_text": "Date,Close\n2024-01-02,5\nnonsense",
    }
    source = tmp_path / "data"
    target = str(tmp_path / "out")
    assert ingest_csv_files(
        spark, land_csv_files(source, [{**download, "csv_text": None}]), target
    ).isEmpty()
    parsed_df = ingest_csv_files(spark, land_csv_files(source, [download]), target)
    assert_same_rows(parsed_df.collect(), parse_csv(*download.values()))


def reference_quotes(data_dir):
    """Yield (symbol, date, fetch time, feed, position, bar fields) for each readable row of the four feeds."""
    for row in read_rows(data_dir, "daily_bars"):
        yield row["symbol"], row["trade_date"], row["fetched_at"], "long", row[
            "bar_id"
        ], [row[f] for f in BAR_FIELDS]
    for row in read_rows(data_dir, "wide_bars"):
        for name, bar in row.items():
            if isinstance(bar, dict):
                yield name.upper(), row["trade_date"], row["fetched_at"], "wide", row[
                    "download_id"
                ], [*bar.values()]
    for row in read_rows(data_dir, "bar_files"):
        for file_id, line_no, symbol, _, day, *values in parse_csv(
            row["file_id"], row["symbol"], row["csv_text"]
        ):
            yield symbol, day, row["fetched_at"], "csv", (file_id, line_no), values[:5]
    for message_id, sent_at, _, symbol, day, *values in reference_parse_messages(
        read_rows(data_dir, "bar_messages")
    ):
        yield symbol, day, sent_at, "json", message_id, values


def test_consolidation_keeps_latest_fetched_bar_across_feeds(spark, sample_dir):
    valid_quotes = [
        quote
        for quote in reference_quotes(sample_dir)
        if 0 < (quote[-1][3] or 0) < math.inf
    ]
    latest_bars, closes = {}, defaultdict(dict)
    for symbol, day, fetched_at, feed, _, ohlcv in sorted(
        valid_quotes, key=lambda quote: quote[:5]
    ):
        latest_bars[symbol, day] = [
            fetched_at,
            feed,
            *(v if math.isfinite(v or 0) else None for v in ohlcv),
        ]
        closes[symbol, day][feed] = ohlcv[3]
    expected = [
        (
            *bar_key,
            *latest_bars[bar_key],
            len(by_feed),
            (max(by_feed.values()) / min(by_feed.values()) - 1) * 100,
        )
        for bar_key, by_feed in closes.items()
    ]
    assert {row[3] for row in expected} == {"long", "wide", "csv", "json"}
    assert_same_rows(consolidated_bars(spark, sample_dir).collect(), expected)


def test_json_records_are_parsed_strictly_and_deduplicated(spark, tmp_path, sample_dir):
    edge_cases = [
        {
            "message_id": -i,
            "sent_at": datetime(2024, 1 + i % 3, 28, 23, 30),
            "payload": payload,
        }
        for i, payload in enumerate(PAYLOADS, 1)
    ]
    sample = read_rows(sample_dir, "bar_messages")
    messages = edge_cases + sample
    for batch in (edge_cases + edge_cases, sample, edge_cases + sample[:50]):
        write_tables(tmp_path, bar_messages=batch)
    parsed_df = stream_json_ingest(spark, str(tmp_path))
    assert_same_rows(parsed_df.collect(), reference_parse_messages(messages))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_read_table_supports_csv_and_json(spark, tmp_path, file_format):
    data_dir = write_tables(
        tmp_path,
        daily_bars=[make_landed_row("A,B", date(2024, 1, 2), 1.5, volume=None)],
    )
    df = read_table(spark, data_dir, "daily_bars")
    df.write.save(
        table_path(data_dir, "daily_bars", file_format), file_format, header=True
    )
    assert (
        read_table(spark, data_dir, "daily_bars", file_format).collect() == df.collect()
    )
