"""Parse numbers and answers from free text. Every function takes a column or column name."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    translate,
    when,
)

from tallyloom.functions.codebooks import (
    EMPTY_CELL_VALUES,
    MISSING,
    NO_VALUES,
    NON_RESPONSE_VALUES,
    SEX_ALIASES,
    YES_VALUES,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

# Possessive quantifiers prevent backtracking, keeping match time linear in the input length.
_PLAIN_DECIMAL = (
    r"\A\p{IsWhite_Space}*+([+-]?[0-9]++(?:\.[0-9]++)?)\p{IsWhite_Space}*+\z"
)
_WORD_BOUNDARY = r"[^\p{L}\p{Nd}_]"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim and collapse whitespace to single spaces, so that labels differing only in spacing group together."""
    return regexp_replace(trim_whitespace(text), r"\p{IsWhite_Space}++", " ")


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase text for matching against known values."""
    return lower(trim_whitespace(text))


def extract_or_null(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if it is empty or there is no match."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal such as " -12.5 ", returning null for anything else.

    A direct cast would also accept "1e3", "NaN" and "7d", which are data entry errors in a questionnaire.
    """
    return extract_or_null(text, _PLAIN_DECIMAL).cast("double")


def parse_share(text: Column | str) -> Column:
    """Parse a published value such as "12.5%" or "0.31*" without rescaling. Markers such as "[c]" become null."""
    return parse_decimal(translate(text, "%*", ""))


def extract_first_number(text: Column | str) -> Column:
    """Extract the first sequence of digits, cast to double to avoid integer overflow."""
    return extract_or_null(text, "([0-9]++)").cast("double")


def parse_sex(text: Column | str) -> Column:
    """Map known aliases to 'male' or 'female', and anything else to 'missing'."""
    alias_map = create_map(
        *(lit(item) for pair in SEX_ALIASES.items() for item in pair)
    )
    return coalesce(alias_map[trim_and_lower(text)], lit(MISSING))


def parse_flag(text: Column | str) -> Column:
    """Parse yes/no answers as 1/0. Plain decimals keep their value; anything else becomes null."""
    answer = trim_and_lower(text)
    return (
        when(answer.isin(*YES_VALUES), 1.0)
        .when(answer.isin(*NO_VALUES), 0.0)
        .otherwise(parse_decimal(text))
    )


def normalize_answer(text: Column | str) -> Column:
    """Trim and lowercase an answer, replacing non-responses such as "refused" and "dk" with null."""
    answer = trim_and_lower(text)
    return when(answer.isin(*NON_RESPONSE_VALUES), None).otherwise(answer)


def nullify_empty_cell(text: Column | str) -> Column:
    """Trim text, preserving case, and replace blanks and placeholders such as "n/a" with null."""
    return when(trim_and_lower(text).isin(*EMPTY_CELL_VALUES), None).otherwise(
        trim_whitespace(text)
    )


def contains_word(text: Column | str, word: str) -> Column:
    """Check for a case-sensitive whole-word match, with no adjacent letter, digit or underscore."""
    # Java's lookbehind sees only half of a surrogate pair for non-BMP letters, so match the adjacent character.
    pattern = rf"(?:\A|{_WORD_BOUNDARY}){re.escape(word)}(?:{_WORD_BOUNDARY}|\z)"
    return contains(text, lit(word)) & rlike(text, lit(pattern))
