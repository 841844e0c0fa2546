"""Generate a small input dataset of edge cases. All data, including the corrupted payloads, is synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.rows import (
    NOW,
    make_candle_payload,
    make_candle,
    day,
    make_listing,
    make_profile,
    make_response,
    run,
    stock,
    update,
    write_input_tables,
)

TRADED_SYMBOLS = ["A", "a", "A ", "É", "￮", "\U0001d538", "SPLIT", "FLAT"]
SYMBOLS = [*TRADED_SYMBOLS, "BUSY", "EDGE", "OLD", "NULLS", "ONE", "NONE", ""]
STORED_RUNS = [None, 1, 2, 3, 4, 5]
INPUT_RUNS = [7, 8, 11]

MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    '"text"',
    '{"t":[1',
    "{} {}",
    "{}}",
    "{},{}",
    "{'s':'ok'}",
]
MISTYPED_ARRAYS = [
    {"t": [1.5]},
    {"t": ["1"]},
    {"t": 1},
    {"o": "n/a"},
    {"c": ["NaN"]},
    {"s": 5},
    {"v": [[1]]},
    {"h": [True]},
]
MISTYPED_PROFILES = [
    {"name": 7},
    {"ipo": 20200101},
    {"phone": ["1"]},
    {"marketCapitalization": "12"},
    {"logo": False},
]
IPO_DATE_STRINGS = [
    None,
    "",
    "2020-02-29",
    "2021-02-29",
    "2020-1-1",
    "2020-01-01\n",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
]


def write(output_dir, seed=0):
    rng = random.Random(seed)
    candles = _generate_candles(rng)
    profiles = _generate_profiles(rng)
    symbols = dict.fromkeys([*SYMBOLS, *(row["symbol"] for row in profiles)])
    return write_input_tables(
        output_dir,
        job_definitions=[
            {"id": 1, "name": "market data load"},
            {"id": 2, "name": "Market Data Load"},
        ],
        job_runs=[
            run(1, created=datetime(2021, 12, 31, 23, 59, 59, tzinfo=UTC)),
            run(2, created=datetime(2022, 1, 1, tzinfo=UTC)),
            run(3, success=False),
            run(4, success=None, job_definition_id=None),
            run(5),
            run(7, success=True),
            run(8, success=None),
        ],
        stage_stocks=[
            stock(symbol, "first", job_run_id=rng.choice(STORED_RUNS))
            for symbol in symbols
        ],
        stage_profiles=profiles,
        stage_candles=rng.sample(candles, len(candles)),
        raw_listings=_shuffle_rows(rng, _generate_listings(rng)),
        raw_profiles=_shuffle_rows(rng, _generate_profile_responses(rng)),
        raw_candles=_shuffle_rows(rng, _generate_candle_responses(rng)),
        candle_updates=_shuffle_rows(rng, _generate_updates(rng, candles)),
        legacy_candles=candles,
        legacy_candles_52wk=_stale_52wk_rows(rng, candles),
    )


def _stale_52wk_rows(rng, candles):
    """Build 52-week rows for a sample of candles using single-candle windows, correct only for a symbol's first."""
    first_by_symbol = {
        row["symbol"]: row
        for row in sorted(candles, key=lambda row: row["ts"], reverse=True)
    }
    sampled_by_key = {
        (row["symbol"], row["ts"]): row
        for row in (*first_by_symbol.values(), *rng.sample(candles, 50))
    }
    rows = [
        *sampled_by_key.values(),
        make_candle("one", day(5)),
        make_candle("ONE", day(5, 1), None),
    ]
    return [
        row
        | {
            "high_52wk": row["high"],
            "low_52wk": row["low"],
            "volume_52wk_avg": row["volume"],
        }
        | {
            "timestamp_52wk_count": rng.choice([1, 1, 1, None]),
            "created": rng.choice([None, day(-1)]),
        }
        for row in rows
    ]


def _shuffle_rows(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * 20
    return rng.sample(rows, len(rows))


def _generate_ids(rng):
    """Return an iterator of unique, shuffled ids on both sides of several multiples of 65,536."""
    return iter(
        rng.sample(
            [
                base + offset
                for base in (65_536, 131_072, 2**40)
                for offset in range(-200, 200)
            ],
            1_200,
        )
    )


def _generate_candles(rng):
    timestamps_by_symbol = {
        symbol: [day(n) for n in range(-150, 420) if n % 7 < 5 and rng.random() < 0.93]
        for symbol in TRADED_SYMBOLS
    }
    timestamps_by_symbol["É"] = [
        ts for ts in timestamps_by_symbol["É"] if not day(-60) < ts < day(330)
    ]
    busy_days = [-3, 4, 68, 69, 361, 368, 375, 432]
    intraday_timestamps = [
        day(rng.choice(busy_days), rng.randrange(0, 86_400, 900)) for _ in range(1_500)
    ]
    timestamps_by_symbol["BUSY"] = sorted(set(intraday_timestamps))
    timestamps_by_symbol["EDGE"] = [
        day(n, second)
        for n in (0, 28, 91, 182, 363, 364, 378)
        for second in (-1, 0, 1, 21_600)
    ]
    timestamps_by_symbol["OLD"] = [
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=221 * n)
        for n in range(-45, 45)
    ]
    rows = [
        make_candle("ONE", day(5)),
        *(make_candle("NULLS", day(n), None, volume=None) for n in range(30)),
    ]
    for symbol, timestamps in timestamps_by_symbol.items():
        price = 50.0
        for index, ts in enumerate(timestamps):
            if symbol != "FLAT" and index % 60 > 14:
                price = round(price * rng.uniform(0.95, 1.053), 1)
            if symbol == "SPLIT" and index % 100 == 99:
                price *= rng.choice([0.5, 1 / 3, 10])
            created = rng.choice(
                [
                    ts + timedelta(days=14),
                    ts + timedelta(days=14, seconds=1),
                    day(405, 10_800),
                ]
            )
            row = make_candle(
                symbol,
                ts,
                price,
                high=price + 1,
                low=price - 1,
                volume=rng.choice([0, 10, 10, 20, 30, 500]),
            )
            row |= {
                "created": created,
                "modified": created + timedelta(days=rng.choice([0, 0, 3])),
            }
            row["job_run_id"] = (
                5 if rng.random() < 0.003 else rng.choice(STORED_RUNS[:-1])
            )
            if rng.random() < 0.15:
                bad_value = rng.choice([None, None, 0.0, -3.0, 9_000.0])
                row[rng.choice(["open", "high", "low", "close", "volume"])] = bad_value
            rows.append(row | ({"close": price} if symbol == "FLAT" else {}))
    return rows


def _generate_profiles(rng):
    tickers = {
        symbol: rng.choice([symbol, "", "A", "NOWHERE"])
        for symbol in SYMBOLS
        if symbol != "a"
    }
    tickers |= {f"CHAIN{n}": f"CHAIN{n + 1}" for n in range(11)}
    tickers |= {"LOOP1": "LOOP2", "LOOP2": "LOOP3", "LOOP3": "LOOP1", "TAIL": "LOOP1"}
    tickers |= {"PAIR1": "PAIR2", "PAIR2": "PAIR1"}
    rows = []
    for index, (symbol, ticker) in enumerate(tickers.items()):
        contacts = ["", " ", "x", "X ", "\tx", "é", "É"]
        phone = rng.choice(contacts)
        web_url = rng.choice(contacts)
        if symbol.startswith("CHAIN"):
            phone = f"phone {index // 2}"
            web_url = f"site {(index + 1) // 2}"
        row = make_profile(
            symbol,
            ticker=ticker,
            phone=phone,
            web_url=web_url,
            name=rng.choice(["", "Ore Co", "Code Co"]),
        )
        row |= {
            name: rng.choice(["", "one", "One"])
            for name in ("country", "currency", "exchange", "industry")
        }
        sizes = [0.0, -1.0, 2.5, 2.5, 40.0]
        row |= {
            name: rng.choice(sizes)
            for name in ("market_capitalization", "shares_outstanding")
        }
        rows.append(
            row
            | {
                "ipo": rng.choice(
                    [None, date(2022, 12, 25), date(2022, 12, 30), date(2023, 1, 2)]
                )
            }
        )
    return rows


def _generate_listings(rng):
    ids = _generate_ids(rng)
    descriptions = ["first", "first", "Second", None, 'a "b"\n']
    rows = [
        make_listing(
            next(ids),
            run_id,
            symbol,
            rng.choice(descriptions),
            fetched_at=_random_timestamp(rng),
        )
        for run_id in INPUT_RUNS
        for symbol in [*SYMBOLS, "NEW", " ", None]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1 if run_id == 8 else 3]))
    ]
    mistyped = map(
        json.dumps,
        [{"symbol": 5}, {"symbol": "A", "description": {}}, {"Symbol": "CASE"}, {}],
    )
    return rows + [
        make_listing(next(ids), rng.choice([8, 9]), "", payload=text)
        for text in (*MALFORMED_JSON, *mistyped)
    ]


def _random_timestamp(rng):
    return NOW - timedelta(
        minutes=15 * rng.randrange(6), microseconds=rng.choice([0, 1])
    )


def _generate_responses(rng, payloads):
    ids = _generate_ids(rng)
    return [
        make_response(
            next(ids),
            rng.choice(INPUT_RUNS),
            rng.choice([*SYMBOLS, "NEW", "STRANGER"]),
            payload,
        )
        | {
            "http_status": rng.choice([200] * 12 + [429, 500, None]),
            "fetched_at": _random_timestamp(rng),
        }
        for payload in payloads
    ]


def _generate_profile_responses(rng):
    def make_payload():
        fields = {
            "name": rng.choice(["One", "Two", None]),
            "shareOutstanding": rng.choice([1, 1.0, 0.1, None]),
        }
        return fields | {
            "ipo": rng.choice(IPO_DATE_STRINGS),
            "ticker": "OTHER",
            "unknown": [1, {}],
        }

    return _generate_responses(
        rng,
        [
            *(make_payload() for _ in range(90)),
            {},
            {},
            {},
            *MISTYPED_PROFILES,
            *MALFORMED_JSON,
        ],
    )


def _generate_candle_responses(rng):
    timestamps = [
        day(0),
        day(-1, 21_600),
        day(-1, 21_599),
        day(363, 21_600),
        day(363, 21_601),
    ]
    timestamps += [day(-140), day(430), day(431)]

    def make_payload():
        prices = [1, 1, 1.0, 60.1, 0, None]
        return make_candle_payload(
            *(
                (rng.choice(timestamps), rng.choice(prices))
                for _ in range(rng.randrange(1, 7))
            )
        )

    mismatched_lengths = [
        make_payload() | {key: rng.choice([None, [], [1.0] * 9])} for key in "ohlcv" * 2
    ]
    missing_timestamps = [
        make_payload() | {"t": []},
        make_payload() | {"t": None},
        {"s": "no_data"},
        {},
    ]
    missing_timestamps.append(make_candle_payload((day(1), 2)) | {"t": [None]})
    return _generate_responses(
        rng,
        [
            *(make_payload() for _ in range(120)),
            *mismatched_lengths,
            *missing_timestamps * 2,
            *MISTYPED_ARRAYS,
            *MALFORMED_JSON,
        ],
    )


def _generate_updates(rng, candles):
    ids = _generate_ids(rng)

    def with_update_metadata(row):
        return row | {
            "update_id": next(ids),
            "job_run_id": rng.choice([5, 7, 8, 99]),
            "received_at": NOW,
        }

    existing_candles = rng.sample(candles, 30)
    rows = [
        with_update_metadata(
            row | rng.choice([{}, {}, {"high": None}, {"high": 0.5}, {"open": 2.0}])
        )
        for row in existing_candles * 3
    ]
    rows += [
        with_update_metadata(
            make_candle("A", day(440), rng.choice([1.0, 1.0, 2.0, None]))
        )
        for _ in range(100)
    ]
    for _ in range(120):
        ts = rng.choice(
            [
                None,
                day(-400),
                *(day(n, second) for n in (433, 434, 800) for second in (-1, 0)),
            ]
        )
        symbol = rng.choice([*SYMBOLS, None, "STRANGER"])
        rows.append(
            with_update_metadata(
                update(0, 0, symbol, ts, rng.choice([None, -1.0, 0.1, 1e5]))
            )
        )
    overlapping_keys = [(symbol, day(n)) for symbol in SYMBOLS for n in (430, 431)]
    return rows + [
        with_update_metadata(update(0, 0, *key, rng.choice([None, 0.0, 1.0, 1.0])))
        for key in overlapping_keys
    ]
