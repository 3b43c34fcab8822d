"""Generate small raw tables covering edge cases. All values, including the malformed text, are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tallyloom.functions.codebooks import GHQ_ITEMS, PGSI_ITEMS
from tallyloom.sources import schemas
from tests.support import SOURCES, wave_rows, write_source

NAN = float("nan")

_NOTES = (
    None,
    "",
    "proxy",
    "Proxy, proxy_form, callbacks, 2tablet",
    "telephone/web\n\ninterpreter.",
    "éproxy 𝐀tablet callback𝐀 telephone٣",
    "🙂tablet🙂 tablet",
    "word " * 5_000 + "callback",
)
_CELLS = (
    "0",
    "0",
    "1",
    "3",
    " 2\t",
    "\xa01",
    "+1",
    "0.5",
    "-0",
    "-3",
    "-9",
    "-8.0",
    "1.",
    ".5",
    "1e1",
    "1,0",
    "x",
    "４",
    "",
    None,
)
_SHARES = (
    "0.31",
    "0.31*",
    " 0.5 ",
    "12.5%",
    "1.5",
    "*",
    "[c]",
    "1,357",
    "nan",
    "-0.1",
    "",
    None,
)


def _generate_wave_rows(rng: random.Random, wave: schemas.Wave) -> list[dict]:
    anxiety_column = next(
        name
        for name in schemas.ANXIETY_QUESTIONS
        if wave.prefix + name in wave.source.columns
    )
    # Skewed keys: person 7 has a third of the records, and area 1000 has a third of the people.
    person_ids = (
        [person_id for person_id in range(1, 91) if rng.random() < 0.9]
        + [7] * 45
        + [2**62 + 1]
    )
    rng.shuffle(person_ids)
    records = [
        {
            "pidp": person_id,
            "record_no": record_no,
            "interviewed_at": rng.choice(
                [
                    None,
                    datetime(2020, 1, 31, 23, 30),
                    datetime(2020, 2, 1),
                    datetime(2021, 6, 15),
                ]
            ),
            "hrpid": rng.choice([person_id, 20_000_000_001, -9, None]),
            "ppid": rng.choice([-8, 3]),
            "psu": rng.choice([1000, 1000, None, person_id % 7, 5000 + person_id]),
            "ind5mus_xw": rng.choice([0.0, 0.5, 1.25, -0.5, -9.0, NAN, None]),
            "indinui_lw": rng.choice([0.0, None]),
            "intdaty_dv": rng.choice([2018, 2019, 2020, 2023, 2024, -9, None]),
            "age_dv": rng.choice([16, 17, 18, 24, 25, 44, 64, 74, 75, 99, -1, None]),
            "sex_dv": rng.choice([1, 1, 1, 2, 2, 2, 0, 3, -9, None]),
            "gor_dv": rng.choice([1, 3, 9, 10, 11, 12, 13, -9, None]),
            "urban_dv": 1,
            "hhtype_dv": None,
            "hhsize": rng.choice([1, 2, 3, 11] + ([-2] if wave.letter == "L" else [])),
            "ethn_dv": rng.choice([1, 1, 1, 97]),
            anxiety_column: rng.choice([0, 1, 2, -8, None]),
            "jbft_dv": rng.choice([1, 2, -8, 3, None]),
            "jbnssec_dv": rng.choice([2, 35, -7]),
            "jbhrs": rng.choice([0.1, 0.1, -8.0, NAN]),
            "fimnnet_dv": rng.choice(
                [
                    0.0,
                    1000.0,
                    1000.0,
                    1000.0,
                    -1.0,
                    -3.0,
                    NAN,
                    None,
                    1e6,
                    rng.uniform(0, 3000),
                ]
            ),
            "sf12pcs_dv": rng.choice([rng.uniform(0, 100), -7.0]),
            "scghq1_dv": rng.choice(
                [*map(float, range(0, 37, 3)), 10.0, 2.5, -3.0, -9.0, NAN, None]
            ),
            "nchild_dv": rng.choice([0, 0, 1, 4]),
            "ivnotes": rng.choice(_NOTES),
        }
        for record_no, person_id in enumerate(person_ids, start=1)
    ]
    records += rng.choices(records, k=20) + [records[0]] * 30
    rng.shuffle(records)
    return wave_rows(wave, records)


def _generate_health_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "seriala": 40_000_000_000 + serial,
            "hseyr": rng.choice([2018, 2018, None]),
            "sex": rng.choice([1, 1, 1, 2, 2, 2, 3, -9, None]),
            "age16g5": rng.choice([1, 2, 3, 4, 7, 7, 7, 12, 13, 15, 16, -8, None]),
            "origin2": rng.choice([1, 5, 6, -1]),
            "hhinc3": rng.choice([1, 2, 3, 96, -9, -1, None]),
            "nssec8": rng.choice([1, 4, 8, 99, 9, -1]),
            "ghq12scr": rng.choice(
                [
                    0.0,
                    0.0,
                    1.0,
                    1.0,
                    2.0,
                    3.0,
                    3.5,
                    4.0,
                    8.0,
                    12.0,
                    -2.0,
                    -8.0,
                    NAN,
                    None,
                ]
            ),
            "pgsisc": rng.choice(
                [0.0] * 8
                + [
                    -0.05,
                    0.5,
                    1.0,
                    1.5,
                    2.0,
                    2.5,
                    3.0,
                    7.0,
                    7.5,
                    8.0,
                    27.0,
                    29.0,
                    -2.0,
                    -1.0,
                    NAN,
                    None,
                ]
            ),
            "probgam": rng.choice([0, 0, 1, 2, -9, None]),
            "onlinegam": rng.choice([0, 1, -8, None]),
            "bmi": rng.choice([22.5, -1.0, NAN]),
        }
        for serial in range(400)
    ]


def _generate_export_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "seriala": rng.choice([1, serial]),
            "sex": rng.choice(
                ["male", " F\xa0", "1", "2", "1.0", "M ", "Refused", None]
            ),
            "age_text": rng.choice(
                ["16 to 24", "35–39", "85 plus", "aged 42", "9" * 30, "old", "", None]
            ),
            "onlinegam": rng.choice(
                [
                    "yes",
                    " N ",
                    "TRUE",
                    "Not Distressed",
                    "1.0",
                    "0",
                    "-9",
                    "2",
                    "maybe",
                    None,
                ]
            ),
            "wt_int": rng.choice(["1.5", " 2 ", "0", "-1", "1e3", "x", None]),
            "remarks": rng.choice(
                [
                    " N/A ",
                    "None",
                    "DK",
                    "don't know",
                    "don’t know",
                    "--",
                    'Fine,\n"Thanks" ',
                    "",
                    None,
                ]
            ),
            **{item: rng.choice(_CELLS) for item in GHQ_ITEMS if serial % 5},
            **{item: rng.choice(_CELLS) for item in PGSI_ITEMS[: serial % 10]},
        }
        for serial in range(120)
    ]
    return rows + rows[:6]


def _generate_sheet_rows(
    rng: random.Random,
    label_column: str,
    labels: list,
    values_by_column: dict[str, tuple],
) -> list[dict]:
    # Skewed key: release 1 has about half of the rows.
    row_counts = {
        1: 110,
        **{release_id: rng.randint(1, 16) for release_id in range(2, 14)},
    }
    rows = []
    for release_id, n_rows in row_counts.items():
        choices = {
            name: rng.sample(values, 4) if release_id > 1 else values
            for name, values in values_by_column.items()
        }
        for row_no in range(1, n_rows + 1):
            row = {
                label_column: rng.choice(labels),
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            rows.append(
                {
                    **(rows[-1] if row_no % 9 == 0 else row),
                    "release_id": release_id,
                    "row_no": row_no,
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_screening_rows(rng: random.Random) -> list[dict]:
    score_generators = {
        "smooth": lambda: rng.random(),
        "tied": lambda: rng.choice([0.0, 0.15, 0.3, 0.1 + 0.2, 0.5, 0.8, 1.0]),
        "timid": lambda: rng.uniform(0, 0.4),
        "broken": lambda: rng.choice([NAN, None, -0.1, 37.5]),
        "lonely": lambda: 0.7,
    }
    models = (
        ["smooth"] * 150 + ["tied"] * 90 + ["timid"] * 25 + ["broken"] * 5 + ["lonely"]
    )
    rows = [
        {
            "prediction_id": prediction_id,
            "person_id": prediction_id // 3,
            "model_name": model,
            "scored_at": datetime(2024, 3, 1, 23, 59)
            + timedelta(minutes=rng.randint(0, 2)),
            "sex": rng.choice(
                ["male", "male", "female", "female", "Male", "missing", None]
            ),
            "age_group": rng.choice(["18–24", "75+", "", "missing", None]),
            "y_true": {"timid": 0, "lonely": 1}.get(
                model, rng.choice([0, 0, 0, 1, 1, -9, None])
            ),
            "score": score_generators[model](),
        }
        for prediction_id, model in enumerate(models)
    ]
    rows += rng.choices(rows, k=20) + [rows[0]] * 140
    rng.shuffle(rows)
    return rows


def _generate_dictionary_rows() -> list[dict]:
    names = [
        "pidp",
        "K_Age_dv ",
        "k_k_x",
        "l_age_dv",
        "n_",
        "PCT men",
        "pct-men",
        "a/b\r\nc",
        "Share_PCT\xa0",
        "Percent\tx",
        "Sex",
    ]
    labels = [
        None,
        "",
        ' a "quoted", label ',
        "two\nlines",
        "return\r\nand\rfeed",
        "back\\slash\\",
        "\\N",
    ]
    return [
        {
            "source_name": source,
            "column_no": column_no,
            "var_name": name,
            "var_label": labels[column_no % len(labels)],
        }
        for source in ("K", "L", "N", "health", "sheets")
        for column_no, name in enumerate(names[: len(names) - len(source)], start=1)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for wave in schemas.WAVES:
        write_source(folder, wave.source, _generate_wave_rows(rng, wave))
    write_source(folder, schemas.HEALTH_SURVEY, _generate_health_rows(rng))
    write_source(folder, schemas.HEALTH_ITEM_EXPORT, _generate_export_rows(rng))

    group_labels = [
        "All participants",
        "All males",
        " All  females\xa0",
        "All",
        "Males 16 to 24",
        "Females 75 plus",
        "males 25 to 34",
    ]
    group_labels += [
        "25 to 34",
        "9 to 15",
        "100 plus",
        "35\tto 44",
        "75+",
        "Base: 18 to 99",
        "",
        None,
    ]
    numeric_values = (0.0, 0.25, 0.5, 1.5, 1.75, 48.0, -0.1, NAN, None, None)
    participation_values = dict.fromkeys(
        ("pct_all", "pct_no_lottery", "unweighted_n", "weighted_n"), numeric_values
    )
    write_source(
        folder,
        schemas.SHEET_PARTICIPATION,
        _generate_sheet_rows(rng, "group_label", group_labels, participation_values),
    )

    shares_by_sex = dict.fromkeys(("pct_all", "pct_male", "pct_female"), _SHARES)
    row_labels = [
        "Bingo",
        " For  fun\xa0",
        "To win",
        "Baseball",
        "Unweighted BASE",
        "Weighted n",
        "TABLE A.11",
        "Table Ax11",
        "",
        None,
    ]
    write_source(
        folder,
        schemas.SHEET_ACTIVITIES,
        _generate_sheet_rows(rng, "activity", row_labels, shares_by_sex),
    )
    write_source(
        folder,
        schemas.SHEET_REASONS,
        _generate_sheet_rows(rng, "reason", row_labels, shares_by_sex),
    )

    feeling_labels = [
        "0 (Hated it)",
        "\xa05",
        "10 (Loved (really)\nit) too",
        "7 ) (",
        "007",
        "9" * 12 + " (big)",
        "Base (1)",
        "５",
        None,
    ]
    feeling_shares = dict.fromkeys(("pct_all", "pct_excl_lottery"), _SHARES)
    write_source(
        folder,
        schemas.SHEET_FEELINGS,
        _generate_sheet_rows(rng, "feeling", feeling_labels, feeling_shares),
    )
    write_source(folder, schemas.SCREENING_LOG, _generate_screening_rows(rng))
    return write_source(
        folder, schemas.VARIABLE_DICTIONARY, _generate_dictionary_rows()
    )


def write_empty_tables(folder: Path) -> str:
    for source in SOURCES:
        write_source(folder, source, [])
    return str(folder)
