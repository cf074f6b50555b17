"""Factories for input rows, plus a set of edge cases. All data is synthetic."""

import json
import math
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count

from riskloom.vocabulary import ANSWERS, PRICE_VALUES

NOON = datetime(2025, 6, 1, 12, tzinfo=UTC)
FIRST_DAY = date(2025, 7, 1)
PRICE_HEADER = "Price,Open,High,Low,Close,Adj Close,Volume"

SAMPLE_ANSWERS = dict(
    zip(
        ANSWERS,
        [
            "Female",
            31,
            "Yes",
            5,
            6,
            2,
            3,
            1,
            4,
            7,
            "Yes",
            "Returns",
            "Growth",
            "Wealth Creation",
            "1-3 Years",
            "Weekly",
        ]
        + [
            "20%-30%",
            "Equity",
            "Education",
            "Dividend",
            "Tax Benefits",
            "Safe Investment",
            "Risk Free",
            "Internet",
        ],
    )
)

_ids = count(2**40)


def bar(stock: str, day: int | None, price: float, **overrides) -> dict:
    """Build a price bar with all six values set to ``price``. IDs increase with each call."""
    trade_date = None if day is None else FIRST_DAY + timedelta(day)
    values = dict.fromkeys(PRICE_VALUES, price)
    return {
        "bar_id": next(_ids),
        "stock": stock,
        "trade_date": trade_date,
        **values,
        "received_at": NOON,
        **overrides,
    }


def history(
    stock: str, prices: Iterable[float], first_day: int = 0, **overrides
) -> list[dict]:
    """Build one bar per price, on consecutive days starting at ``first_day``."""
    return [
        bar(stock, day, price, **overrides)
        for day, price in enumerate(prices, first_day)
    ]


def walk(
    days: int, seed: int, drift: float = 0.0, volatility: float = 0.02
) -> list[float]:
    """Generate prices from a geometric random walk starting at 100."""
    rng, prices = random.Random(seed), [100.0]
    while len(prices) < days:
        prices.append(prices[-1] * math.exp(rng.gauss(drift, volatility)))
    return prices


def make_price_file(*lines: str, header: str = PRICE_HEADER, end: str = "\n") -> str:
    """Build the contents of a raw price CSV file from the given data lines."""
    return end.join([header, "Ticker,X", "Date,", *lines]) + end


def make_download(ticker: str, body: str | None, hours: int = 0) -> dict:
    return {
        "download_id": next(_ids),
        "ticker": ticker,
        "fetched_at": NOON + timedelta(hours=hours),
        "body": body,
    }


def response(**overrides) -> dict:
    return {
        "response_id": next(_ids),
        **{name: str(answer) for name, answer in SAMPLE_ANSWERS.items()},
        **overrides,
    }


def make_investor(level: str, year: int = 2024, **overrides) -> dict:
    return {
        "investor_id": next(_ids),
        "surveyed_on": date(year, 1, 1),
        **SAMPLE_ANSWERS,
        **overrides,
        "investor_risk_level": level,
    }


def record(**overrides: str) -> str:
    """Build a CSV line of a survey export. Overrides are inserted verbatim, without escaping."""
    return ",".join(str(value) for value in (SAMPLE_ANSWERS | overrides).values())


def upload(
    *lines: str, header: str = ",".join(ANSWERS), end: str = "\n", hours: int = 0
) -> dict:
    return {
        "file_id": next(_ids),
        "uploaded_at": NOON + timedelta(hours=hours),
        "body": end.join([header, *lines]),
    }


def questionnaire(*omitted_fields: str, **overrides) -> str:
    return json.dumps(
        {
            name: answer
            for name, answer in (SAMPLE_ANSWERS | overrides).items()
            if name not in omitted_fields
        }
    )


def request(payload: str | None) -> dict:
    return {
        "request_id": next(_ids),
        "investor_id": None,
        "requested_at": NOON,
        "payload": payload,
    }


def prediction(risk_level: str | None = "Moderate", **overrides) -> dict:
    return {
        "prediction_id": next(_ids),
        "investor_id": 1,
        "model_name": "made_up",
        "data_split": "live",
        "predicted_at": NOON,
        "risk_level": risk_level,
        "confidence": 0.5,
        **overrides,
    }


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case and deliberately corrupt rows to append to each input table."""
    late_arrival_time = NOON + timedelta(days=200)
    return {
        "price_bars": [
            *history("FLAT", [0.1] * 70),
            *history("FLAT_AT_FIRST", [33.3] * 40 + walk(30, 1)),
            *history("SHORT", walk(35, 2)),
            *history("FIFTY", walk(50, 3)),
            *history("FAR_FROM_ZERO", [1e4 + price / 100 for price in walk(60, 4)]),
            *history("żó/łć 1+1:%41", walk(70, 5, drift=0.03), close_price=-1.0),
            *history("", walk(66, 6)),
            *history("007", walk(66, 7), first_day=400),
            *history("REVOKED", walk(52, 8)),
            bar("REVOKED", 10, -5.0, bar_id=-1, received_at=late_arrival_time),
            bar("REVOKED", 51, 0.0, bar_id=-2, received_at=late_arrival_time),
            bar("ONCE", 0, 5.0),
            bar("ONCE", 0, -5.0, bar_id=-3, received_at=late_arrival_time),
            *[bar("BUSY", 3, float(price)) for price in range(1, 700)] * 2,
            *(
                bar("BROKEN", 1, 1.0, volume=value)
                for value in (None, math.nan, math.inf, -math.inf)
            ),
            *[bar("BROKEN", None, 1.0, low_price=math.nan)] * 2,
        ],
        "stock_labels": [
            {
                "stock": stock,
                "labeled_on": FIRST_DAY + timedelta(day),
                "risk_level": level,
            }
            for stock, day, level in [
                ("FLAT", 0, None),
                ("FLAT", 1, "Medium Risk"),
                ("FLAT", 1, "Low Risk"),
                ("FLAT", 2, "High Risk"),
                ("żó/łć 1+1:%41", 0, "Medium Risk"),
                ("007", 0, None),
                ("UNPRICED", 0, "High Risk"),
            ]
        ],
        "price_downloads": [
            make_download(
                ".IDX",
                make_price_file(
                    "2025-01-03,1,2,3,4,5,6",
                    "",
                    " ",
                    "2025-01-02, 1e1 ,+.5,5.,-0,\xa07,0",
                ),
            ),
            make_download(
                "DUP.A",
                make_price_file(
                    "2025-01-02,x,1,1,1,1,1",
                    "2025-01-02,2,2,2,2,2,2",
                    "2025-01-02,3,3,3,3,3,3",
                ),
            ),
            make_download(
                "DUP.A", make_price_file("2025-01-02,9,9,9,9,9,9", end="\r\n")
            ),
            make_download("DUP.A", make_price_file(), hours=5),
            make_download(
                "BAD.A",
                make_price_file(
                    *(
                        f"2025-01-02,{x},1,1,1,1,1"
                        for x in ("1e999", "0x1p3", "1d", "inf", "")
                    )
                ),
            ),
            make_download(
                "BAD.B",
                make_price_file(
                    *(
                        f"{day},1,1,1,1,1,1"
                        for day in ("2025-02-30", "2025-1-2", " 2025-01-02")
                    )
                ),
            ),
            make_download(
                "LONG.A",
                make_price_file("2025-01-02,1,1,1,1,1,1", "2025-01-03,1,1,1,1,1,1,"),
            ),
            make_download(
                "CUT.A", make_price_file("2025-01-02,1,1,1", "2025-01-03,1,1,1,1,1,1")
            ),
            make_download(
                "TWICE.A",
                make_price_file(
                    "2025-01-02,1,2,3,4,5,6,7", header=f"{PRICE_HEADER},Open"
                ),
            ),
            make_download(
                "LACKS.A",
                make_price_file(
                    "2025-01-02,1,1,1,1,1",
                    header=PRICE_HEADER.replace("Adj Close,", ""),
                ),
            ),
            make_download(
                "FLAT",
                make_price_file(
                    "2025-07-01,.1,.1,.1,.1,.1,.1", "2025-07-02,1,1,1,1,1,1"
                ),
            ),
            make_download("NONE.A", None),
            make_download("NONE.A", ""),
        ],
        "survey_files": [
            upload(
                record(source='"a ""b"", c\r\nd"'),
                "",
                record(gender='"N/A"', age='""'),
                "",
                end="\r\n",
            ),
            upload(
                record(),
                record(),
                record(gender=" Female"),
                record(gender="\u3000"),
                hours=2,
            ),
            upload(record(), hours=1),
            upload(
                record() + ",x",
                header="\ufeff"
                + ",".join(f'" {name.upper()}? "' for name in (*ANSWERS, "age")),
            ),
            upload(record(reason_fd='"' + 'so, ""long""\n' * 5000 + '"')),
            upload(record(), header=",".join(("sex", *ANSWERS[1:]))),
            upload(),
            upload(header=""),
        ],
        "survey_responses": [
            response(),
            response(gender="\u2003fEMALE\n", age="3.1e1", investment_avenues="TRUE"),
            response(source="o'neil-mcDONALD/éCOLE 2nd  x_y", age="25"),
            response(
                age="150.5",
                gold="1e999",
                ppf="0x10",
                debentures="4d",
                equity_market=None,
            ),
            response(
                age="-0",
                mutual_funds="-2",
                duration="about 4.5 or 4 years",
                expect="12. to 7",
            ),
            response(
                age="50", duration="LONG", objective="Safety and GROWTH", expect="lots"
            ),
            response(duration="more  than 2", objective="secure"),
            response(**dict.fromkeys(ANSWERS)),
            response(**dict.fromkeys(ANSWERS, " ")),
        ],
        "labeled_investors": [
            *(
                make_investor("Moderate", year, **dict.fromkeys(ANSWERS))
                for year in (2024, 2025)
            ),
            *(
                make_investor(level)
                for level in ("Aggressive", "Conservative", "Aggressive")
            ),
            make_investor(
                "Conservative",
                age=-1e6,
                gold=2.5,
                gender="Missing",
                source="it's \\ ${this}",
                factor="",
            ),
            make_investor(
                "Aggressive", 2025, age=1e300, gender="female ", avenue="Stamps"
            ),
        ],
        "scoring_requests": [
            *[request(questionnaire(age="\t4e1 ", gender="female ", source=""))] * 3,
            *map(
                request,
                [
                    questionnaire() + " x",
                    "",
                    "null",
                    "[]",
                    "{}",
                    json.dumps(questionnaire()),
                ],
            ),
            request(questionnaire("gold", "age", extra=1)),
            request(questionnaire(age_group="Adult", zzz=1)),
            request(questionnaire(Age=1, note=None)),
            request(questionnaire(age=None, gold="x")),
            request(questionnaire(age=True, gold={"a": 1}, ppf="1e999", gender=1)),
            request(questionnaire(gender=["Male"], source=7.5)),
            request(questionnaire(age=1e300, factor='é"\n\U0001f600')),
        ],
        "prediction_log": [
            *[prediction("\xa0aGGressive\n", confidence=1.0)] * 2,
            prediction(
                "Conservative",
                confidence=0.0,
                predicted_at=datetime(2025, 6, 1, 23, 59, 59, 999999, UTC),
            ),
            *(
                prediction(confidence=value, model_name="broken")
                for value in (None, math.nan, -0.001, math.inf)
            ),
            *(prediction(level, confidence=None) for level in (None, "\t", "Bold")),
            prediction(
                model_name="one_class", data_split="test", actual_level="Moderate"
            ),
            prediction(
                model_name="untested", data_split="train", actual_level="Aggressive"
            ),
            *(
                prediction(
                    data_split="test",
                    actual_level=actual,
                    probabilities={
                        "aggressive": score,
                        "conservative": -score,
                        "moderate": 0.0,
                    },
                )
                for actual, score in [
                    ("Aggressive", 0.5 + 2e-16),
                    ("Moderate", 0.5),
                    ("Conservative", 0.0),
                    ("Conservative", 7e300),
                    ("Aggressive", -0.0),
                    ("Moderate", math.nan),
                ]
            ),
        ],
    }
