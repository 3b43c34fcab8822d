"""Household panel transformations: three survey waves covering the same participants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyloom.functions.bands import age_band, bin_number
from tallyloom.functions.codebooks import (
    COUNTRIES,
    MISSING,
    OBSERVED,
    PANEL_MISSING_CODES,
    QUINTILES,
    REGIONS,
    SEXES,
)
from tallyloom.functions.codes import decode, split_value_and_label, nullify_codes
from tallyloom.functions.quoting import literal, sql_literals
from tallyloom.operators.columns import (
    LABEL_SUFFIX,
    rename_with_labels,
    select_existing,
    stack,
    include_label_columns,
)
from tallyloom.operators.quantiles import quantile_cut_points
from tallyloom.operators.records import (
    fetch_records,
    first_per_key,
    union_on_common_keys,
)
from tallyloom.runtime import run_concurrently, materialise_to_parquet
from tallyloom.sources import raw
from tallyloom.sources.schemas import (
    ANXIETY_QUESTIONS,
    RECORD_COLUMNS,
    WAVE_ANSWERS,
    WAVES,
    Wave,
)

# Standardised columns, in output order, mapped to their names in the analysis-ready panel.
READABLE_NAMES = {
    "pidp": "participant_id",
    "wave": "survey_wave",
    "wave_num": "wave_number",
    "hrpid": "household_reference_id",
    "ppid": "household_parent_id",
    "ind5mus_xw": "individual_crosssectional_weight",
    "indinui_lw": "individual_longitudinal_weight",
    "intdaty_dv": "interview_year",
    "age_dv": "age_years",
    "sex_dv": "sex",
    "gov_region": "region",
    "country": "country",
    "urban_dv": "urban_status",
    "hhtype_dv": "household_type",
    "hhsize": "household_size",
    "ethn_dv": "ethnicity",
    "anxiety_raw": "anxiety_level",
    "jbft_dv": "employment_status",
    "jbnssec_dv": "job_social_class",
    "jbhrs": "hours_worked_weekly",
    "fimnnet_dv": "net_monthly_income",
    "sf12pcs_dv": "physical_health_score",
    "scghq1_dv": "mental_health_score",
    "nchild_dv": "num_children",
}
_ID_COLUMNS = ("pidp", "wave", "wave_num", "record_no")
_DECODED_COLUMNS = ("sex_dv", "gov_region", "country")

STANDARD_COLUMNS = tuple(dict.fromkeys([*_ID_COLUMNS, *READABLE_NAMES]))
CODED_COLUMNS = tuple(
    name for name in STANDARD_COLUMNS if name not in _ID_COLUMNS + _DECODED_COLUMNS
)
ANALYSIS_COLUMNS = tuple(READABLE_NAMES.values())
LABEL_COLUMNS = tuple(READABLE_NAMES[name] + LABEL_SUFFIX for name in CODED_COLUMNS)
HARMONISED_COLUMNS = (
    "participant_id",
    "survey_wave",
    "sex_harmonised",
    "age_group_harmonised",
    "survey_year_harmonised",
    "income_quintile_harmonised",
    "age_years",
    "employment_status",
    "net_monthly_income",
    "mental_health_score",
    "anxiety_level",
)

# Numeric survey answers, excluding IDs, weights and dates.
ANALYTIC_VARIABLES = (
    "age_years",
    "urban_status",
    "household_type",
    "household_size",
    "ethnicity",
    "anxiety_level",
    "employment_status",
    "job_social_class",
    "hours_worked_weekly",
    "net_monthly_income",
    "physical_health_score",
    "mental_health_score",
    "num_children",
)

# Answer columns included in the standardised panel.
ANSWERS_OF_INTEREST = (
    *(name for name in WAVE_ANSWERS if name not in ("psu", "ivnotes")),
    "anxiety_raw",
)

WAVE_LETTERS = tuple(wave.letter for wave in WAVES)

# A single directory containing all raw waves, or a mapping from wave letter to directory.
WaveFolders = str | Mapping[str, str]


def scan_waves(spark: SparkSession, source_dir: WaveFolders) -> dict[Wave, DataFrame]:
    """Scan each raw wave with its declared schema. Raises an error if a wave is missing."""
    wave_dirs = (
        source_dir
        if isinstance(source_dir, Mapping)
        else {wave.letter: source_dir for wave in WAVES}
    )
    scan_tasks = (
        partial(raw.scan, spark, wave_dirs[wave.letter], wave.source) for wave in WAVES
    )
    return dict(zip(WAVES, run_concurrently(spark, scan_tasks)))


def resolve_source_column(
    answer: str, wave: Wave, available_columns: Sequence[str]
) -> str:
    """Return an answer's raw column name. ``anxiety_raw`` resolves to the highest-priority question in the wave."""
    if answer in RECORD_COLUMNS:
        return answer
    candidates = [
        wave.prefix + name
        for name in (ANXIETY_QUESTIONS if answer == "anxiety_raw" else [answer])
    ]
    return next(
        (name for name in candidates if name in available_columns), candidates[0]
    )


def select_wave_records(
    raw_df: DataFrame, wave: Wave, answers: Sequence[str] = ANSWERS_OF_INTEREST
) -> DataFrame:
    """Select ``pidp``, ``record_no`` and ``answers`` without the wave prefix. NaNs and missing columns become null."""
    available_columns = raw_df.columns
    column_types = {**wave.source.columns, **wave.source.alternatives}
    source_columns = {
        answer: resolve_source_column(answer, wave, available_columns)
        for answer in ("pidp", "record_no", *answers)
    }
    return raw_df.selectExpr(
        *(
            f"{raw.value_or_null(name, column_types[name], available_columns)} AS {answer}"
            for answer, name in source_columns.items()
        )
    )


def read_waves(
    spark: SparkSession,
    source_dir: WaveFolders,
    answers: Sequence[str] = ANSWERS_OF_INTEREST,
) -> dict[Wave, DataFrame]:
    """Scan all waves and apply ``select_wave_records`` to each."""
    return {
        wave: select_wave_records(raw_df, wave, answers)
        for wave, raw_df in scan_waves(spark, source_dir).items()
    }


def with_wave_columns(df: DataFrame, wave: Wave) -> DataFrame:
    return df.selectExpr(
        "*", f"{literal(wave.letter)} AS wave", f"{wave.number} AS wave_num"
    )


def union_waves(waves: Mapping[Wave, DataFrame]) -> DataFrame:
    """Union all waves, adding ``wave`` and ``wave_num`` columns."""
    return stack(with_wave_columns(df, wave) for wave, df in waves.items())


def _deduplicate_each_wave(waves: Mapping[Wave, DataFrame]) -> list[DataFrame]:
    return [
        with_wave_columns(first_per_key(df, ["pidp"], "record_no"), wave)
        for wave, df in waves.items()
    ]


def deduplicate_waves(waves: Mapping[Wave, DataFrame]) -> DataFrame:
    """Return the first record by ``record_no`` for each participant and wave."""
    return stack(_deduplicate_each_wave(waves))


def balance_waves(waves: Mapping[Wave, DataFrame]) -> DataFrame:
    """Deduplicate as in ``deduplicate_waves``, keeping only participants present in every wave."""
    return union_on_common_keys(_deduplicate_each_wave(waves), "pidp")


def balance_stored_waves(waves: Mapping[Wave, DataFrame]) -> DataFrame:
    """Apply ``balance_waves`` to just the ID columns of stored waves, then fetch the full matching records."""
    id_columns = "pidp", "record_no"
    ids_by_wave = split_by_wave(
        materialise_to_parquet(
            balance_waves({wave: df.select(*id_columns) for wave, df in waves.items()})
        )
    )
    return union_waves(
        {
            wave: fetch_records(ids_by_wave[wave], df, *id_columns)
            for wave, df in waves.items()
        }
    )


def waves_attended() -> Column:
    """Return an aggregate expression that concatenates a participant's wave letters in order, e.g. 'KN'."""
    letter_exprs = (
        f"IF(bool_or(wave = {literal(wave.letter)}), {literal(wave.letter)}, '')"
        for wave in WAVES
    )
    return F.expr(f"concat({', '.join(letter_exprs)})")


def split_by_wave(df: DataFrame) -> dict[Wave, DataFrame]:
    """Split a stored table partitioned by wave into one DataFrame per wave. Inverse of ``union_waves``."""
    return {
        wave: df.filter(col("wave") == wave.letter).drop("wave", "wave_num")
        for wave in WAVES
    }


def standardise(df: DataFrame) -> DataFrame:
    """Decode sex, region and country, and select the columns in their standard order."""
    decode_specs = {
        "sex_dv": ("sex_dv", SEXES),
        "gov_region": ("gor_dv", REGIONS),
        "country": ("gor_dv", COUNTRIES),
    }
    available_columns = df.columns
    decoded_columns = {
        name: decode(source, codebook)
        for name, (source, codebook) in decode_specs.items()
        if source in available_columns
    }
    return select_existing(df.withColumns(decoded_columns), STANDARD_COLUMNS)


def waves_using_codes(waves: Mapping[Wave, DataFrame]) -> dict[str, list[str]]:
    """Map each coded column to the waves where it has a missing-value code. Collects one row per wave in one pass."""
    has_code_exprs = [
        f"max({name} < 0 AND {name} IN ({sql_literals(PANEL_MISSING_CODES)})) AS {name}"
        for name in CODED_COLUMNS
    ]
    flag_rows = union_waves(
        {wave: df.selectExpr(*has_code_exprs) for wave, df in waves.items()}
    ).collect()
    return {
        name: sorted(row.wave for row in flag_rows if row[name])
        for name in CODED_COLUMNS
    }


def nullify_missing_codes(standardised_df: DataFrame) -> DataFrame:
    """Replace missing-value codes with null in every coded column. A genuine income of -1 is therefore nulled too."""
    available_columns = standardised_df.columns
    return standardised_df.withColumns(
        {
            name: nullify_codes(name, PANEL_MISSING_CODES)
            for name in CODED_COLUMNS
            if name in available_columns
        }
    )


def model_ready(
    standardised_df: DataFrame, coded_waves: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace missing-value codes with null and record the reason in a label column after each value column.

    A column is labelled only in the waves that ``waves_using_codes`` lists for it.
    """
    cleaned_columns = {}
    for name, waves in coded_waves.items():
        is_labelled = (
            "true"
            if len(waves) == len(WAVES)
            else f"wave IN ({sql_literals(waves or [None])})"
        )
        observed_label = F.expr(
            f"IF({name} IS NOT NULL AND {is_labelled}, {literal(OBSERVED)}, NULL)"
        )
        cleaned_columns[name], cleaned_columns[name + LABEL_SUFFIX] = (
            split_value_and_label(name, PANEL_MISSING_CODES, observed_label)
        )
    return select_existing(
        standardised_df.withColumns(cleaned_columns),
        include_label_columns(STANDARD_COLUMNS),
    )


def with_readable_names(cleaned_df: DataFrame) -> DataFrame:
    return rename_with_labels(cleaned_df, READABLE_NAMES)


def build_labelled_panel(
    waves: Mapping[Wave, DataFrame], *, reread: bool = False
) -> DataFrame:
    """Build the analysis-ready panel, including label columns, directly from the wave records.

    Set ``reread`` to materialise the balanced records, so balancing runs once and labels are computed on each read.
    """
    balanced_df = (
        materialise_to_parquet(balance_waves(waves)) if reread else balance_waves(waves)
    )
    return with_readable_names(
        model_ready(standardise(balanced_df), waves_using_codes(waves))
    )


def build_unlabelled_panel(waves: Mapping[Wave, DataFrame]) -> DataFrame:
    """Build the analysis-ready panel without labels, avoiding the extra scan in ``waves_using_codes``."""
    return with_readable_names(nullify_missing_codes(standardise(balance_waves(waves))))


def with_shared_categories(panel_df: DataFrame) -> DataFrame:
    """Add the harmonised sex, age band and year, skipping any whose source column is missing."""
    derived_columns = {
        "sex_harmonised": ("sex", coalesce("sex", lit(MISSING))),
        "age_group_harmonised": ("age_years", age_band("age_years")),
        "survey_year_harmonised": ("interview_year", col("interview_year")),
    }
    available_columns = panel_df.columns
    return panel_df.withColumns(
        {
            name: expr
            for name, (source, expr) in derived_columns.items()
            if source in available_columns
        }
    )


def compute_income_cut_points(panel_df: DataFrame) -> list[float]:
    """Compute exact income quintile cut points across all waves of a stored or materialised balanced panel."""
    return quantile_cut_points(panel_df, "net_monthly_income", len(QUINTILES))


def with_income_quintile(panel_df: DataFrame, cut_points: Sequence[float]) -> DataFrame:
    quintile = bin_number("net_monthly_income", cut_points).cast("string")
    return panel_df.withColumn(
        "income_quintile_harmonised", coalesce(quintile, lit(MISSING))
    )


def get_required_answers(columns: Sequence[str]) -> list[str]:
    """Return the raw answer columns needed to derive the given analysis-ready or harmonised columns."""
    source_columns = {
        **{readable_name: name for name, readable_name in READABLE_NAMES.items()},
        "region": "gor_dv",
        "country": "gor_dv",
        "sex_harmonised": "sex_dv",
        "age_group_harmonised": "age_dv",
        "survey_year_harmonised": "intdaty_dv",
        "income_quintile_harmonised": "fimnnet_dv",
    }
    required_columns = {source_columns[name] for name in columns}
    return [answer for answer in ANSWERS_OF_INTEREST if answer in required_columns]
