"""Column functions for raw scraped text: missing tokens, prices, star counts.

All are built from Spark's own expressions, so they run inside generated code on
the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a CSV reader in the pandas tradition reads as missing. A raw
# catalog cell equal to one of these (exactly: case and spaces count) is NULL.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A decimal digit of any script other than ASCII 0-9 (Java regex class intersection).
NON_ASCII_DIGIT = r"[\p{Nd}&&[^0-9]]"


def is_missing_token(col: Column) -> Column:
    """True where a text value is one of ``MISSING_TOKENS``; NULL stays NULL."""
    return col.isin(*MISSING_TOKENS)


def null_if_missing(col: Column) -> Column:
    """The text value, or NULL if it is a missing-value token."""
    return F.when(is_missing_token(col), F.lit(None).cast("string")).otherwise(col)


def strip_non_numeric(col: Column) -> Column:
    """Deletes every character but the digits 0-9 and the dot."""
    return F.regexp_replace(col, r"[^0-9.]", "")


def coerce_numeric(col: Column, to: str = "double") -> Column:
    """Text to number; text that does not read as one becomes NULL, never an error."""
    return col.try_cast(to)


def parse_price(col: Column) -> Column:
    """A scraped price as a double.

    The rule is deliberately lossy, as the catalog's cleaning has always been:
    every character but 0-9 and '.' is deleted and the rest is read as a number,
    so ``"₹1,299.50"`` gives 1299.5, ``Rs. 499`` gives 0.499, ``-5`` gives 5 and
    ``10-20`` gives 1020. Text holding a digit of another script, an empty
    remainder or one that is not a number (``1.2.3``) gives NULL.
    """
    return F.when(col.rlike(NON_ASCII_DIGIT), F.lit(None).cast("double")).otherwise(
        coerce_numeric(strip_non_numeric(col))
    )


def extract_star_count(col: Column, key: str = "5_stars") -> Column:
    """The count stored under ``key`` in a star-histogram JSON text, as a double.

    Read by pattern, not by a JSON parser: only digits right after
    ``"<key>":`` count, so a space after the colon, a missing key or a NULL
    text gives 0.
    """
    digits = F.regexp_extract(col, '"' + key + '":([0-9]+)', 1)
    return F.coalesce(coerce_numeric(digits), F.lit(0.0))


def star_counts(col: Column, stars: int = 5) -> Column:
    """The counts of a star-histogram JSON object, from one star up, as an array of decimals.

    A missing member counts 0. NULL if the text is no JSON object or if a count is not
    written in digits only. Other members do not matter.
    """
    members = F.when(col.rlike(r"\}\s*$"), F.from_json(col, "map<string,string>"))
    count = lambda key: F.when(F.map_contains_key(members, key), F.element_at(members, key)).otherwise("0")
    digits = F.array(*[count(f"{k}_stars") for k in range(1, stars + 1)])
    sound = members.isNotNull() & F.forall(digits, lambda d: F.coalesce(d.rlike("^[0-9]{1,18}$"), F.lit(False)))
    return F.when(sound, F.transform(digits, lambda d: d.try_cast("decimal(20,0)")))
