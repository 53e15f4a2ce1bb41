"""Text expressions: white-space handling, case mapping and label normalisation.

White space follows Python's ``str.isspace``: Unicode White_Space plus the ASCII
information separators U+001C..U+001F, which Java's ``\\s`` leaves out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character-class body for white space; used inside (?U) patterns.
WS_CLASS = r"\s\x1c-\x1f"
NON_WS = rf"[^{WS_CLASS}]"

_STRIP_PATTERN = rf"(?U)^[{WS_CLASS}]+|[{WS_CLASS}]+$"
_BLANK_PATTERN = rf"(?U)^[{WS_CLASS}]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_blank(c) -> Column:
    """True for empty or white-space-only strings; null stays null."""
    return _col(c).rlike(_BLANK_PATTERN)


def blank_to_null(c) -> Column:
    """Empty and white-space-only strings become null; others are unchanged."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def title_case_letter_runs(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``non-binary`` becomes ``Non-Binary``; characters other than letters are kept.
    Spark's ``initcap`` only starts words after spaces, so runs are split explicitly.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))), F.lower(F.substr(r, F.lit(2)))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


# Gender codes mapped to standard labels (compared after stripping, in lower case).
GENDER_CODES = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}


def normalize_gender(c) -> Column:
    """Strip; m/male -> Male, f/female -> Female in any case; others title-cased."""
    stripped = strip_ws(c)
    low = F.lower(stripped)
    expr = None
    for code, label in GENDER_CODES.items():
        cond = low == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(title_case_letter_runs(stripped))
    )


def normalize_label(c) -> Column:
    """Labels as text, stripped and lower-cased."""
    return F.lower(strip_ws(_col(c).cast("string")))
