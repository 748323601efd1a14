"""Text clean-up expressions for addresses, codes and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_leading_zeros(col) -> Column:
    """Delete every run of zeros not preceded by a digit (``00512 N 009TH`` ->
    ``512 N 9TH``); a lone ``0`` disappears too."""
    return F.regexp_replace(_c(col), r"(?<![0-9])0+", "")


def squish(col) -> Column:
    """Collapse runs of white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def title_case(col) -> Column:
    """Upper-case each letter whose preceding character is not a letter and
    lower-case every other letter (``27TH`` -> ``27Th``, ``O'NEIL`` -> ``O'Neil``)."""
    chars = F.split(_c(col), "")
    return F.when(_c(col).isNull(), F.lit(None)).otherwise(F.array_join(F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.coalesce(F.get(chars, i - 1).rlike(r"^\p{L}$"), F.lit(False)),
            F.upper(ch)).otherwise(F.lower(ch))), ""))


def rewrite_chain(col, rules) -> Column:
    """Apply ordered literal replacements: ``text`` after the last rule and the
    number of rules that changed it, as a struct ``(text, applied)``.

    ``rules`` is an array column of structs ``(find, replace_with)`` in the
    order of application, so the rules can come from a table. Each rule works
    on what the previous one left; a null ``replace_with`` deletes, and an
    empty or null ``find`` changes nothing.
    """
    def step(done, rule):
        new = F.when(rule["find"].isNull() | (rule["find"] == ""), done["text"]).otherwise(
            F.replace(done["text"], rule["find"], F.coalesce(rule["replace_with"], F.lit(""))))
        return F.struct(new.alias("text"),
                        (done["applied"] + F.coalesce((new != done["text"]).cast("int"), F.lit(0))).alias("applied"))

    return F.aggregate(_c(rules), F.struct(_c(col).alias("text"), F.lit(0).alias("applied")), step)


def before_first_comma(col) -> Column:
    """Text before the first comma (the whole text when there is none)."""
    return F.substring_index(_c(col), ",", 1)


def drop_first_token(col) -> Column:
    """Remove the first white-space separated token (a house number)."""
    return F.regexp_replace(_c(col), r"^\s*\S+\s*", "")


def extract_zip(col) -> Column:
    """First run of five digits, else null."""
    found = F.regexp_extract(_c(col), r"([0-9]{5})", 1)
    return F.when(found == "", F.lit(None)).otherwise(found)


def contains_word(col, word: str) -> Column:
    """Case-sensitive substring test; null text gives false."""
    return F.coalesce(_c(col).contains(word), F.lit(False))


def format_label(col, style: str, digits: int = 0) -> Column:
    """A number as printed text: ``comma`` (1,234), ``percent`` (0.5 as 50%) or
    ``dollar`` ($1,234; negative: -$1,234), with ``digits`` decimals. Null stays null."""
    c = _c(col).cast("double")
    if style == "comma":
        return F.format_number(c, digits)
    if style == "percent":
        return F.concat(F.format_number(c * 100, digits), F.lit("%"))
    if style == "dollar":
        return F.concat(F.when(c < 0, "-$").otherwise("$"), F.format_number(F.abs(c), digits))
    raise ValueError(f"unknown label style: {style}")
