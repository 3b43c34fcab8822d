"""Questionnaire codebooks and the categories shared by all sources."""

MISSING = "missing"
OBSERVED = "observed"

# Missing-value codes, mapped to the reason the answer is missing.
PANEL_MISSING_CODES = {
    -9: "missing",
    -8: "inapplicable",
    -7: "proxy/partial",
    -2: "refusal",
    -1: "don't know",
}
HEALTH_MISSING_CODES = {-9: "refused", -8: "don't know", -1: "not applicable"}

SEXES = {1: "male", 2: "female"}

# Government office regions; the first nine make up England.
REGIONS = {
    1: "North East",
    2: "North West",
    3: "Yorkshire & Humber",
    4: "East Midlands",
    5: "West Midlands",
    6: "East of England",
    7: "London",
    8: "South East",
    9: "South West",
    10: "Wales",
    11: "Scotland",
    12: "Northern Ireland",
}
COUNTRIES = {
    code: "England" if code <= 9 else region for code, region in REGIONS.items()
}

# Health survey answer codes.
AGE_GROUPS = {
    1: "16–19",
    **{code: f"{5 * code + 10}–{5 * code + 14}" for code in range(2, 15)},
    15: "85+",
}
ETHNICITIES = {1: "White", 2: "Mixed", 3: "Asian", 4: "Black", 5: "Other"}
INCOME_GROUPS = {1: "low", 2: "medium", 3: "high"}
SOCIAL_CLASSES = {
    1: "higher_managerial",
    2: "lower_managerial",
    3: "intermediate",
    4: "small_employers",
    5: "lower_supervisory",
    6: "semi_routine",
    7: "routine",
    8: "never_worked",
    99: "other",
}
SECOND_SCREEN_LABELS = {0: "not_problem_gambler", 1: "problem_gambler"}
NO_YES = {0: "no", 1: "yes"}

# Shared age bands in ascending order, with their inclusive lower bounds.
AGE_BAND_LOWER_BOUNDS = {
    "18–24": 18,
    "25–34": 25,
    "35–44": 35,
    "45–54": 45,
    "55–64": 55,
    "65–74": 65,
    "75+": 75,
}
AGE_BANDS = tuple(AGE_BAND_LOWER_BOUNDS)
AGE_GROUP_TO_BAND = {
    group: AGE_BANDS[min((code - 1) // 2, 6)] for code, group in AGE_GROUPS.items()
}

# The health survey records income in tertiles, which are mapped to the bottom, middle and top quintiles.
QUINTILES = ("1", "2", "3", "4", "5")
INCOME_GROUP_TO_QUINTILE = {"low": "1", "medium": "3", "high": "5"}

# Three label sets for the Problem Gambling Severity Index (PGSI) bands, in order of increasing severity.
RISK_BANDS = ("No risk", "Low risk", "Moderate risk", "Problem gambling")
GAMBLER_TYPES = (
    "Non-problem gambler",
    "Low-risk gambler",
    "Moderate-risk gambler",
    "Problem gambler",
)
MERGED_RISK_BANDS = ("No risk", "Low risk", "At-risk gambling")

# Inclusive thresholds for classifying a respondent as a case, and the maximum score on each scale.
PROBLEM_GAMBLING_THRESHOLD = 8
DISTRESS_THRESHOLD = 4
SEVERE_DISTRESS_THRESHOLD = 8
PGSI_MAX = 27
GHQ12_MAX = 12

# Items summed to compute the General Health Questionnaire (GHQ-12) and PGSI scores.
GHQ_ITEMS = (
    "ghqconc",
    "ghqsleep",
    "ghquse",
    "ghqdecis",
    "ghqstrai",
    "ghqover",
    "ghqenjoy",
    "ghqface",
    "ghqunhap",
    "ghqconfi",
    "ghqworth",
    "ghqhappy",
)
PGSI_ITEMS = tuple(f"pgsi{number}" for number in range(1, 10))

# Recognised free-text answers, in lower case.
SEX_ALIASES = {
    "1": "male",
    "male": "male",
    "m": "male",
    "2": "female",
    "female": "female",
    "f": "female",
}
YES_VALUES = ("yes", "y", "true", "distressed")
NO_VALUES = ("no", "n", "false", "not distressed")
NON_RESPONSE_VALUES = (
    "",
    "na",
    "n/a",
    "-",
    "--",
    "none",
    "null",
    "nan",
    "don't know",
    "dont know",
    "refused",
    "dk",
)
EMPTY_CELL_VALUES = ("", "none", "nan", "na", "n/a")
MISSING_CATEGORY_VALUES = ("", "missing", "nan", "na", "n/a")
