"""A small edge-case dataset. All IDs, amounts and malformed lines are synthetic.

One account holds a third of the transactions, many of them in a single hour. Values are null, NaN,
negative, tied, wrongly cased or outside the month; IDs recur in several splits; and the CSV files
have shuffled, missing and extra columns and deliberately corrupted lines.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from pathlib import Path

from ledger_risk.domain import ACTIONS, SPLITS
from ledger_risk.sources.deliveries import (
    ALL_FILE_SPECS,
    PREDICTION_FILES,
    TRANSACTION_FILES,
    FileSpec,
)
from tests.support import write_data_folder

NAN = float("nan")
SKEWED_ACCOUNT = "C0"

_EDGE_CASE_IDS = [
    "c1",
    " C1",
    "C1 ",
    "",
    "C,1",
    'C"1',
    "#C1",
    "Ç1",
    "￮1",
    "𝐂1",
    "C\\1",
    "C'1",
]
_ACCOUNT_IDS = [f"C{number}" for number in range(70)] + _EDGE_CASE_IDS
_EXTERNAL_IDS = [
    None,
    "",
    "B1",
    "B2",
    "M1",
    "M2",
    "m3",
    " M1",
    "X1",
    "𝐌1",
    "M" + "9" * 2000,
]

_VALID_INTEGERS = [
    "0",
    "1",
    "1.0",
    "+1",
    "1e0",
    "10e-1",
    "0.1E1",
    "-0",
    ".0",
    "",
    "NaN",
]
_VALID_DECIMALS = ["12.5", "-3.25", "100", "2e2", ".5", "7.", "0", "", "NaN"]
_INVALID_NUMBERS = [
    "x",
    " 1",
    "1 ",
    "1,5",
    "1d",
    "0x1",
    "inf",
    "nan",
    "1e999",
    "--",
    ".",
    "1e",
    "١",
]
_INVALID_INTEGERS = ["1.5", "15e-1", "1e-30", "99999999999999999999"]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Write all input tables and return the folder."""
    rng = random.Random(seed)
    account_splits = {
        account: rng.choices(SPLITS, [5, 3, 2])[0] for account in _ACCOUNT_IDS
    }
    account_splits[SKEWED_ACCOUNT] = "train"
    labelled = [
        account
        for account in rng.sample(_ACCOUNT_IDS, 76)
        if account_splits[account] != "test"
    ]
    scores = [
        (
            account,
            account_splits[account],
            *(_score(rng, digits) for digits in (1, 2, 9)),
        )
        for account in rng.sample(_ACCOUNT_IDS, 78)
    ]
    roster = rng.choices([*_ACCOUNT_IDS, "C-unknown"], k=60)
    saved_ids = [*roster[:20], *rng.choices([*_ACCOUNT_IDS, None], k=55)]
    return write_data_folder(
        folder,
        bank_txns=list(_generate_transactions(rng, account_splits)),
        supplied_summaries=[
            (account, account_splits.get(account, "val"), *_random_summary(rng))
            for account in [*rng.sample(_ACCOUNT_IDS, 70), "C-summary-only"]
        ],
        account_labels=[
            (
                account,
                account_splits.get(account, "train"),
                position,
                int(rng.random() < 0.35),
            )
            for position, account in _shuffle_with_positions(
                rng, [*labelled, "C-label-only"]
            )
        ],
        account_roster=[
            (*row, rng.choice([0, 1, None]))
            for row in _shuffle_with_positions(rng, roster)
        ],
        saved_flags=[
            (*row, rng.choice([0, 1, 1, None]))
            for row in _shuffle_with_positions(rng, saved_ids)
        ],
        model_scores=scores + rng.sample(scores, 15),
        csv_lines=list(_generate_csv_lines(rng)),
        later_txns=[
            (seq, "test", *rest)
            for seq, _, *rest in _generate_transactions(rng, account_splits)
        ],
        later_summaries=[
            (account, "test", *_random_summary(rng))
            for account in rng.sample(_ACCOUNT_IDS, 20)
        ],
        later_roster=[(*row, None) for row in _shuffle_with_positions(rng, roster)],
    )


def _shuffle_with_positions(rng: random.Random, values: Sequence) -> list[tuple]:
    """Pair values with ascending, non-contiguous positions and shuffle the pairs."""
    rows = list(
        zip(sorted(rng.sample(range(-50, 5000), len(values))), values, strict=True)
    )
    return rng.sample(rows, len(rows))


def _score(rng: random.Random, digits: int) -> float | None:
    return rng.choices(
        [round(rng.random(), digits), 0.0, 1.0, None, NAN], [20, 1, 1, 1, 1]
    )[0]


def _random_amount(rng: random.Random, may_be_missing: bool = True) -> float | None:
    choices = [
        round(rng.uniform(-200, 3000), 2),
        100.0 * rng.randint(-1, 4),
        1e9,
        None,
        NAN,
    ]
    return rng.choices(choices, [60, 25, 0.2, may_be_missing, may_be_missing])[0]


def _random_summary(rng: random.Random) -> list:
    count, hourly, daily = rng.choices([None, *range(12)], k=3)
    return [count, *(_random_amount(rng) for _ in range(9)), hourly, daily]


def _generate_transactions(
    rng: random.Random, account_splits: dict[str, str]
) -> Iterator[tuple]:
    other_ids = [
        a
        for a in _ACCOUNT_IDS[1:]
        for _ in range(rng.choice([0, 1, 1, 2, 3, 8, 15, 25]))
    ]
    for seq, account in _shuffle_with_positions(
        rng, [SKEWED_ACCOUNT] * 400 + ["C1"] * 150 + other_ids + [None] * 9
    ):
        is_skewed = account == SKEWED_ACCOUNT
        yield (
            seq,
            (
                account_splits[account]
                if account in account_splits and rng.random() < 0.96
                else rng.choice(SPLITS)
            ),
            account,
            rng.choices(
                [rng.randint(-30, 760), 100, 719, None], [12, 6 * is_skewed + 1, 1, 1]
            )[0],
            rng.choice(
                [*ACTIONS, *ACTIONS, "TRANSFER", "TRANSFER", "transfer", "FEE", None]
            ),
            rng.choice(_ACCOUNT_IDS if rng.random() < 0.5 else _EXTERNAL_IDS),
            _random_amount(rng),
            _random_amount(rng),
            _random_amount(rng, may_be_missing=not is_skewed),
            rng.choice([0, 0, 0, 1, None]),
        )


def _generate_csv_lines(rng: random.Random) -> Iterator[tuple]:
    for batch in (3, 10, 11):
        for spec in ALL_FILE_SPECS:
            for name in spec.splits:
                if batch == 10 and (spec is PREDICTION_FILES or name == "x_val.csv"):
                    continue
                header_only = batch == 11 and name in ("predictions.csv", "y_val.csv")
                num_rows = (
                    0 if header_only else 150 if spec is TRANSACTION_FILES else 40
                )
                for line_no, text in _shuffle_with_positions(
                    rng, _generate_csv_file(rng, spec, num_rows, batch == 11)
                ):
                    yield batch, name, line_no, text


def _generate_csv_file(
    rng: random.Random, spec: FileSpec, num_rows: int, drop_last: bool
) -> list[str]:
    headers = [*list(spec.columns)[: -1 if drop_last else None], "Memo"]
    rng.shuffle(headers)

    def generate_field(header: str) -> str:
        if header == "Memo":
            return rng.choice(["", "a, b", 'say "hi",', '"', "x" * 5000 + ',"' * 3000])
        if header in ("AccountID", "External"):
            return rng.choice([SKEWED_ACCOUNT] * 15 + _ACCOUNT_IDS[-30:] + ["NaN"])
        if header == "Action":
            return rng.choice(ACTIONS)
        is_integer = spec.columns[header].dataType.simpleString() != "double"
        if rng.random() < 0.03:
            return rng.choice(_INVALID_NUMBERS + _INVALID_INTEGERS * is_integer)
        if header == "Hour" and rng.random() < 0.8:
            return str(rng.randint(0, 719))
        return rng.choice(_VALID_INTEGERS if is_integer else _VALID_DECIMALS)

    def format_field(text: str) -> str:
        is_quoted = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    def format_line(fields: Sequence[str]) -> str:
        return ",".join(map(format_field, fields))

    def generate_data_line() -> str:
        fields = [generate_field(header) for header in headers]
        malformed = [
            format_line(fields[:-1]),
            format_line([*fields, ""]),
            format_line(headers),
            "",
            " ",
        ]
        return format_line(fields) if rng.random() < 0.9 else rng.choice(malformed)

    return [format_line(headers), *(generate_data_line() for _ in range(num_rows))]
