"""Fuzz tests comparing the parsers with pure-Python references on randomly generated and corrupted inputs."""

import csv
import io
import json
import math
import random
import re
from datetime import date

import pyarrow as pa

from riskloom.functions.text import title_case
from riskloom.sources import price_files, questionnaires, survey_files
from riskloom.sources.survey_files import NULL_TOKENS
from riskloom.vocabulary import ANSWERS, CATEGORICAL_ANSWERS, NUMERIC_ANSWERS
from tests.samples import SAMPLE_ANSWERS, PRICE_HEADER, make_price_file


def corrupt_text(text, rng, tokens):
    for _ in range(rng.choice([0, 1, 1, 2, 4])):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset] + rng.choice(tokens) + text[offset + rng.choice([0, 1, 3]) :]
        )
    return text


def make_indexed_df(spark, column, texts):
    return spark.createDataFrame(pa.table({"id": range(len(texts)), column: texts}))


def decimal(text):
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def reference_bars(body):
    header_line, *lines = re.split("\r?\n", body)
    header = header_line.split(",")
    rows = [line.split(",") for line in lines[2:] if line]
    if any(len(fields) > len(header) for fields in rows) or not set(
        PRICE_HEADER.split(",")
    ) <= set(header):
        return None
    bars = {}
    for fields in rows:
        day, *values = (
            (fields + [""] * len(header))[header.index(name)]
            for name in PRICE_HEADER.split(",")
        )
        if None not in (bar := (parse_iso_date(day), *map(decimal, values))):
            bars.setdefault(day, bar)
    return sorted(bars.values())


def reference_verdict(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_number(value):
        return type(value) in (int, float, str) and decimal(str(value)) is not None

    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "not_object", []
    violations = {
        "missing_key": set(ANSWERS) - parsed.keys(),
        "forbidden_key": parsed.keys() & questionnaires.FORBIDDEN_KEYS,
        "unexpected_key": parsed.keys() - ANSWERS,
        "null_value": [name for name in parsed if parsed[name] is None],
        "not_numeric": [
            name for name in NUMERIC_ANSWERS if not is_number(parsed.get(name))
        ],
        "not_text": [
            name
            for name in CATEGORICAL_ANSWERS
            if not isinstance(parsed.get(name), str)
        ],
    }
    return next(
        ((verdict, sorted(keys)) for verdict, keys in violations.items() if keys),
        ("valid", []),
    )


def test_price_file_parsing_matches_reference(spark):
    rng = random.Random(1)
    valid_body = make_price_file(
        *(f"2025-01-{day},1.5,20,3e2,-4,55.25,600" for day in (13, 11, 12, 11, 30, 31))
    )
    tokens = [
        "",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "\xa0",
        ".",
        "-",
        "+",
        "e",
        "e999",
        "d",
        "0",
        "2",
        "NaN",
        '"',
    ]
    bodies = [corrupt_text(valid_body, rng, tokens) for _ in range(3000)]
    for row in price_files.parse_price_files(
        make_indexed_df(spark, "body", bodies)
    ).collect():
        assert (
            row.bars and [(bar.trade_date, *bar[2:]) for bar in row.bars]
        ) == reference_bars(bodies[row.id])


def test_questionnaire_validation_matches_reference(spark):
    rng = random.Random(2)
    values = [
        None,
        True,
        [],
        {},
        [1],
        "",
        "7",
        " 7\n",
        "7.",
        "1e5",
        "x",
        "null",
        0,
        -0.0,
        1e-320,
        10**45,
        2.5,
        "é😀",
    ]
    tokens = [
        "",
        ",",
        '"',
        "}",
        "{",
        "]",
        ":",
        " ",
        "\n",
        "\\",
        "\\u00",
        "\x00",
        "\xa0",
        "0",
        ".",
        "e",
        "-",
        "+",
        "//",
    ]
    payloads = []
    for _ in range(4000):
        mutated_keys = rng.sample(
            [*ANSWERS, "age_group", "Age", ""], rng.choice([0, 1, 2])
        )
        text = json.dumps(
            SAMPLE_ANSWERS | {name: rng.choice(values) for name in mutated_keys},
            ensure_ascii=rng.random() < 0.5,
        )
        payloads.append(
            rng.choice(
                [text, corrupt_text(text, rng, tokens), text + rng.choice(tokens)]
            )
        )
    rows = questionnaires.validate(
        make_indexed_df(spark, "payload", payloads)
    ).collect()
    for row in rows:
        assert (row.verdict, row.offending_keys) == reference_verdict(
            row.payload
        ), row.payload
        if row.verdict == "valid":
            assert row.numbers == [
                float(json.loads(row.payload)[name]) for name in NUMERIC_ANSWERS
            ]
    assert len({row.verdict for row in rows}) == 8


def test_survey_records_round_trip_through_csv(spark):
    rng = random.Random(3)
    tokens = [
        "",
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "NA",
        "None",
        "😀",
    ]
    bodies, expected = [], []
    for file_id in range(300):
        header = rng.sample([*ANSWERS, "remark"], len(ANSWERS) + 1)
        records = [
            {name: "".join(rng.choices(tokens, k=rng.randrange(4))) for name in header}
            for _ in range(3)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.DictWriter(
            buffer, header, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writeheader()
        writer.writerows(records)
        bodies.append(buffer.getvalue())
        answer_rows = (
            [None if record[name] in NULL_TOKENS else record[name] for name in ANSWERS]
            for record in records
        )
        expected += [(file_id, *record) for record in answer_rows]
    files_df = survey_files.split_survey_files(make_indexed_df(spark, "body", bodies))
    assert survey_files.explode_records(files_df, "id").collect() == expected


def test_title_case_matches_str_title(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("aAzZéÉяЯ  \t\n\xa0-'–_1%$\\😀", k=rng.randrange(9)))
        for _ in range(5000)
    ]
    rows = (
        make_indexed_df(spark, "text", texts).selectExpr(title_case("text")).collect()
    )
    assert [text for (text,) in rows] == [text.title() for text in texts]
