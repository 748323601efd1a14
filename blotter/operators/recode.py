"""Code decoding and lookups against hand-made code lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import _c, contains_word

#: Race codes of arrests and tickets and their labels.
RACE_CODES = {"A": "Asian", "B": "Black", "I": "Native American",
              "H": "Latino/Hispanic", "U": "Unknown", "W": "White"}
#: Sex codes and their labels.
SEX_CODES = {"F": "Female", "M": "Male", "U": "Unknown"}
#: Allowed ethnicity codes (kept as codes).
ETHNICITY_CODES = ("H", "N", "U")

#: Force report demographics: the first word found decides the race label.
FORCE_RACE_WORDS = (("Native", "Native American"), ("Hispanic", "Latino/Hispanic"),
                    ("White", "White"), ("Black", "Black"))


def decode_strict(col, mapping: Mapping[str, str], what: str) -> Column:
    """Map codes to labels; null stays null and an unknown code fails the job.

    The failure is a ``raise_error`` inside the projection, so the check costs
    no extra pass over the data.
    """
    c = _c(col)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for code, label in mapping.items():
        expr = expr.when(c == code, F.lit(label))
    return expr.otherwise(F.raise_error(F.concat(F.lit(f"unknown {what} code: "), c)).cast("string"))


def classify_by_pattern(col, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """First rule whose word the text contains wins; null text gets ``default``."""
    expr = None
    for word, label in rules:
        cond = contains_word(col, word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def lookup_required(df: DataFrame, codes: DataFrame, left_key: str, code_col: str,
                    check_col: str, what: str) -> DataFrame:
    """Left join to a code list and fail on any row that finds no entry.

    ``codes`` must be unique in ``code_col``; it is a small fixed list and is
    broadcast, so the fact table is never shuffled for the lookup.
    """
    joined = df.join(codes, F.col(left_key) == F.col(code_col), "left")
    return joined.withColumn(
        check_col,
        F.when(F.col(code_col).isNull() & F.col(left_key).isNotNull(),
               F.raise_error(F.concat(F.lit(f"{what} missing from code list: "), F.col(left_key)))
               .cast(joined.schema[check_col].dataType))
        .otherwise(F.col(check_col)))
