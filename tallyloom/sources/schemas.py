"""Raw table definitions: names, declared schemas and required columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tallyloom.functions.codebooks import GHQ_ITEMS, PGSI_ITEMS


@dataclass(frozen=True, eq=False)
class Source:
    """A raw table, stored in the input folder as ``<name>.parquet`` or ``<name>.csv``."""

    name: str
    columns: Mapping[str, str]
    """Lower-case column names mapped to their Spark types."""
    optional: frozenset[str] = frozenset()
    """Columns that cause a warning instead of a job failure when missing."""
    alternatives: Mapping[str, str] = field(default_factory=dict)
    """Columns found in only some extracts. They are read if present, with no warning if missing."""

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


@dataclass(frozen=True)
class Wave:
    """One wave of the panel. Answer columns are prefixed with the wave letter, as in ``k_age_dv``."""

    letter: str
    number: int
    source: Source

    @property
    def prefix(self) -> str:
        return f"{self.letter.lower()}_"


RECORD_COLUMNS = {
    "pidp": "bigint",
    "record_no": "bigint",
    "interviewed_at": "timestamp_ntz",
}

# Anxiety questions in order of preference. Each wave asks one of them.
ANXIETY_QUESTIONS = ("mhgad", "mhealthtyp1")

# Answer columns common to all waves, without the wave prefix.
WAVE_ANSWERS = {
    "hrpid": "bigint",
    "ppid": "bigint",
    "psu": "bigint",
    "ind5mus_xw": "double",
    "indinui_lw": "double",
    "intdaty_dv": "int",
    "age_dv": "int",
    "sex_dv": "int",
    "gor_dv": "int",
    "urban_dv": "int",
    "hhtype_dv": "int",
    "hhsize": "int",
    "ethn_dv": "int",
    "jbft_dv": "int",
    "jbnssec_dv": "int",
    "jbhrs": "double",
    "fimnnet_dv": "double",
    "sf12pcs_dv": "double",
    "scghq1_dv": "double",
    "nchild_dv": "int",
    "ivnotes": "string",
}


def _make_wave(letter: str, number: int, anxiety_question: str) -> Wave:
    prefix = f"{letter.lower()}_"
    answer_columns = {
        prefix + name: data_type
        for name, data_type in {**WAVE_ANSWERS, anxiety_question: "int"}.items()
    }
    source = Source(
        f"panel_wave_{letter.lower()}",
        {**RECORD_COLUMNS, **answer_columns},
        optional=frozenset({"interviewed_at", *answer_columns}),
        alternatives={
            **{
                prefix + question: "int"
                for question in ANXIETY_QUESTIONS
                if question != anxiety_question
            },
            prefix + "gamble_pgsi": "double",
        },
    )
    return Wave(letter, number, source)


WAVES = (
    _make_wave("K", 11, "mhealthtyp1"),
    _make_wave("L", 12, "mhealthtyp1"),
    _make_wave("N", 14, "mhgad"),
)

HEALTH_SURVEY = Source(
    "health_survey",
    {
        "seriala": "bigint",
        **dict.fromkeys(
            ("hseyr", "sex", "age16g5", "origin2", "hhinc3", "nssec8"), "int"
        ),
        "ghq12scr": "double",
        "pgsisc": "double",
        "probgam": "int",
        "onlinegam": "int",
        "bmi": "double",
    },
)

_EXPORT_COLUMNS = (
    "sex",
    "age_text",
    "onlinegam",
    "wt_int",
    *GHQ_ITEMS,
    *PGSI_ITEMS,
    "remarks",
)
HEALTH_ITEM_EXPORT = Source(
    "health_item_export",
    {"seriala": "bigint", **dict.fromkeys(_EXPORT_COLUMNS, "string")},
    optional=frozenset(_EXPORT_COLUMNS),
    alternatives={"ghq12scr": "string", "pgsisc": "string"},
)

_SHEET_KEY_COLUMNS = {"release_id": "bigint", "row_no": "int"}
_SHEET_SHARE_COLUMNS = dict.fromkeys(("pct_all", "pct_male", "pct_female"), "string")
SHEET_PARTICIPATION = Source(
    "sheet_participation",
    {
        **_SHEET_KEY_COLUMNS,
        "group_label": "string",
        **dict.fromkeys(
            ("pct_all", "pct_no_lottery", "unweighted_n", "weighted_n"), "double"
        ),
    },
)
SHEET_ACTIVITIES = Source(
    "sheet_activities",
    {**_SHEET_KEY_COLUMNS, "activity": "string", **_SHEET_SHARE_COLUMNS},
)
SHEET_REASONS = Source(
    "sheet_reasons", {**_SHEET_KEY_COLUMNS, "reason": "string", **_SHEET_SHARE_COLUMNS}
)
SHEET_FEELINGS = Source(
    "sheet_feelings",
    {
        **_SHEET_KEY_COLUMNS,
        **dict.fromkeys(("feeling", "pct_all", "pct_excl_lottery"), "string"),
    },
)

SCREENING_LOG = Source(
    "screening_log",
    {
        "prediction_id": "bigint",
        "person_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "sex": "string",
        "age_group": "string",
        "income_quintile": "string",
        "y_true": "int",
        "score": "double",
    },
)

VARIABLE_DICTIONARY = Source(
    "variable_dictionary",
    {
        "source_name": "string",
        "column_no": "int",
        "var_name": "string",
        "var_label": "string",
    },
)
