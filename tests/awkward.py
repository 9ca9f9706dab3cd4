"""Small input tables of edge cases. All data, including the malformed vendor responses, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

from basinrank.sources.tables import INDICATORS, RATIOS

EDGE_CASE_SYMBOLS = [
    "NULL",
    "",
    " PAD",
    "PAD ",
    "LINE\n",
    "ÉCU",
    "\U0001f30a",
    "Ａ",
    "#HASH",
    'Q"T',
    "A,B",
    ".TO",
    "AB.X.TO",
    "AB.X",
    "AB.Y",
    "ab.x",
    "CD.L",
    "X-U",
    "x-ws",
    "ALL-P-J",
    "A.PRB",
    "-AB",
    "THIRTEENCHARS",
]
SYMBOLS = [*EDGE_CASE_SYMBOLS, *(f"S{i:02d}" for i in range(70))]
SECTORS = [
    *["Mining"] * 6,
    *["Power"] * 3,
    "Banks",
    "Banks",
    "mining",
    "Mining ",
    "UNK",
    "",
    None,
    'Pulp, "Paper"\r\n',
]
COUNTRIES = [
    *["Velmarra"] * 4,
    "vm",
    "\tVM ",
    "NA",
    "Île Sorvane",
    "Ostrevane",
    "Q",
    "1A",
    "é ",
    " ",
    "",
    None,
]
REGIONS = ["north", "NORTH", "North ", "Côte Est", "ANY", "any", "", None]
WEIGHTS = [
    "1",
    "2.5",
    "+3.",
    ".5",
    " 4\t",
    "1e1",
    "0",
    "-1",
    "",
    None,
    "n/a",
    "1d",
    "0x1p1",
    "NaN",
    "1e999",
    "0,5",
]
NULL_OR_NON_FINITE = [None, math.nan, math.inf, -math.inf]
KNOWN_ON = [
    date(year, 6, 1) + timedelta(days)
    for year in (2020, 2022, 2025)
    for days in (-400, -20, -1, 0, 214)
]
MALFORMED_RESPONSES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "7",
    "<html>",
    '{"sector": "Min',
    '{"sector": "A"} x',
    "{}{}",
    "{},{}",
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_float(
        low: float, high: float, missing_rate: float = 0.15
    ) -> float | None:
        return (
            choice(NULL_OR_NON_FINITE)
            if rng.random() < missing_rate
            else round(rng.uniform(low, high), 1)
        )

    def random_symbol() -> str | None:
        return "S01" if rng.random() < 0.33 else choice([*SYMBOLS, None, "UNLISTED"])

    def random_history_key() -> dict:
        return {"symbol": random_symbol(), "known_on": choice(KNOWN_ON)}

    return {
        "listings": _assign_shuffled_seq(
            rng,
            [
                _make_listing(rng, symbol)
                for symbol in [*SYMBOLS, *(random_symbol() for _ in range(60))]
            ],
        ),
        "issuer_registry": [
            {"cik": rng.randrange(-3, 150), "ticker": random_symbol()}
            for _ in range(60)
        ]
        * 2,
        "company_profiles": _assign_shuffled_seq(
            rng,
            [
                {
                    "symbol": random_symbol(),
                    "sector": choice(SECTORS),
                    "country": choice(COUNTRIES),
                }
                | {name: random_float(-1, 5, missing_rate=0.7) for name in INDICATORS}
                | {"has_water_targets": choice([1.0, None])}
                for _ in range(190)
            ],
        ),
        "sites": _assign_shuffled_seq(
            rng,
            [
                {
                    "symbol": random_symbol(),
                    "site_id": choice(["A", "B", "C", "", None]),
                    "country": choice(COUNTRIES),
                }
                | {
                    "region": choice(REGIONS),
                    "lat": choice([None, 1.5]),
                    "lon": -0.0,
                    "weight": choice(WEIGHTS),
                }
                for _ in range(220)
            ],
        ),
        "vendor_records": _make_vendor_records(
            rng, [random_symbol() for _ in range(400)]
        ),
        "fundamentals": [
            {
                "symbol": symbol,
                "pb": random_float(-0.5, 6),
                "roe": random_float(-1, 1),
                "profit_margin": random_float(-1, 1),
            }
            for symbol in rng.sample([*SYMBOLS, "UNLISTED"], 75)
        ],
        "daily_prices": _make_prices(rng),
        "return_labels": [
            {"symbol": symbol, "target": random_float(-1, 1)}
            for symbol in rng.sample(SYMBOLS, 70)
        ],
        "stress_lookup": _assign_shuffled_seq(
            rng,
            [
                {
                    "country": choice(COUNTRIES),
                    "region": choice(REGIONS[:5]),
                    "baseline_water_stress": choice(WEIGHTS[:10]),
                }
                for _ in range(24)
            ],
        ),
        "sector_vulnerability": [
            {"sector": sector, "water_vulnerability": value}
            for sector, value in {
                "Mining": " 0.9",
                "Power": "7e-1",
                "Banks": "tbd",
                "UNK": "0.1",
                "": None,
            }.items()
        ],
        "exchange_country": [
            {"exchange": "NYSE", "country": "NA"},
            {"exchange": "XPAR", "country": None},
        ],
        "country_aliases": [
            {"spelling": spelling, "country_code": code}
            for spelling, code in {
                "VELMARRA": "VM",
                "ÎLE SORVANE": "IS",
                "NA": "XX",
                "1A": "OA",
                "": "BL",
            }.items()
        ],
        "sector_history": _assign_shuffled_seq(
            rng,
            [random_history_key() | {"sector": choice(SECTORS)} for _ in range(150)],
        ),
        "fundamentals_history": _assign_shuffled_seq(
            rng,
            [
                random_history_key()
                | {"period_end": choice(KNOWN_ON[:5])}
                | {name: random_float(-1, 3) for name in RATIOS}
                for _ in range(300)
            ],
        ),
        "site_history": _assign_shuffled_seq(
            rng,
            [
                random_history_key()
                | {
                    "site_id": choice(["A", "a", "", None]),
                    "closed": rng.random() < 0.3,
                    "country": choice(COUNTRIES),
                }
                | {"region": choice(REGIONS), "weight": choice(WEIGHTS)}
                for _ in range(400)
            ],
        ),
    }


def _assign_shuffled_seq(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign unique ``seq`` values that have gaps, include negatives, and do not follow file order."""
    return [
        row | {"seq": seq}
        for row, seq in zip(rows, rng.sample(range(-500, 2_000), len(rows)))
    ]


def _make_listing(rng: random.Random, symbol: str | None) -> dict:
    dates = [
        "2016-02-29",
        "2017-02-30",
        "2016-2-9",
        " 2016-02-09",
        "2016-02-09\n",
        "1998",
        "0000-01-01",
        "null",
        None,
    ]
    names = [
        "Alpha, Inc.",
        'The "Beta" Co',
        "Fundry",
        "Units United",
        "Zed",
        "Éta",
        "",
        None,
    ]
    return {
        "symbol": symbol,
        "name": rng.choice([*names * 3, "Gold etf", "2Fund_x"]),
        "exchange": rng.choice([*["NYSE", "XPAR", "XOSL"] * 9, "nyse", None]),
        "asset_type": rng.choice(
            [*["Stock", "Equity", "Common Stock"] * 9, "ETF", None]
        ),
        "ipo_date": rng.choice(dates),
        "delisting_date": rng.choice(dates),
        "status": rng.choice([*["Active"] * 25, "Active ", None]),
        "isin": rng.choice([None, str(rng.randrange(150))]),
    }


def _make_vendor_records(rng: random.Random, symbols: list[str | None]) -> list[dict]:
    ratios = [
        1.25,
        -3,
        0,
        1e-7,
        "2.5",
        " 1e2 ",
        "N/A",
        "Infinity",
        "1e999",
        True,
        None,
        {"raw": 1},
        [1],
    ]
    records = []
    for symbol in symbols:
        fields = {
            key: rng.choice([*SECTORS, 7, {"name": "Mining"}])
            for key in ("sector", "Sector")
        }
        fields |= {
            key: rng.choice([*COUNTRIES, False]) for key in ("country", "Country")
        }
        fields |= {
            key: rng.choice(ratios)
            for key in ("priceToBook", "returnOnEquity", "profitMargins", "PRICETOBOOK")
        }
        fields["nested"] = {"sector": "Inner", "priceToBook": 9}
        payload = json.dumps(
            dict(rng.sample(list(fields.items()), rng.randrange(10))),
            ensure_ascii=rng.random() < 0.5,
        )
        records.append(
            {
                "symbol": "UNLISTED" if symbol is None else symbol,
                "feed": rng.choice(["info", "info", "overview", "overview", "Info"]),
                "fetched_at": datetime(2025, 6, 1, tzinfo=UTC)
                + timedelta(hours=rng.randrange(72), microseconds=-1),
                "payload": (
                    rng.choice(MALFORMED_RESPONSES) if rng.random() < 0.2 else payload
                ),
            }
        )
    records = _assign_shuffled_seq(rng, records)
    return rng.sample(
        [*records, *records[:40], *[records[0]] * 100], len(records) + 140
    )


def _make_prices(rng: random.Random) -> list[dict]:
    fetched_at = datetime(2025, 7, 4, tzinfo=UTC)
    rows = []
    for symbol in [
        *SYMBOLS[:5],
        "AB.TO",
        "AB.L",
        "CD.L.TO",
        "CD.V",
        ".V",
        *SYMBOLS[-64:-4],
        "S68.MX",
        "S68.PA",
    ]:
        last_date = rng.choice(
            [
                *[date(2025, 7, 2)] * 10,
                date(2022, 6, 30),
                date(2022, 6, 29),
                date(2021, 3, 20),
            ]
        )
        for days_back in range(rng.choice([252, 256, 270, 290, 290, 310])):
            close = (
                rng.choice([*NULL_OR_NON_FINITE, 0.0, -2.0])
                if rng.random() < 0.05
                else float(rng.randrange(8, 16))
            )
            row = {
                "vendor_symbol": symbol,
                "trade_date": last_date - timedelta(days_back),
                "adj_close": close,
            }
            rows += [row | {"fetched_at": fetched_at}] * rng.choice([0, *[1] * 60, 2])
            for delay_days in range(
                1, 20 if symbol == "S10" else rng.choice([1] * 9 + [2])
            ):
                restated_close = rng.choice([None, 9.5, 11.0])
                rows.append(
                    row
                    | {
                        "adj_close": restated_close,
                        "fetched_at": fetched_at + timedelta(delay_days),
                    }
                )
    return rng.sample(rows, len(rows))
