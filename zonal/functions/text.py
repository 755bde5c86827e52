"""Text expressions: nightly price parsing and zone-name matching keys.

Everything here compiles to built-in Spark expressions (regular expressions,
``translate``), so it runs inside whole-stage code generation with no Python
worker.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price: optional '$', digits plain or grouped by commas in threes, an
# optional '.' with one or two decimals, then optional white space and a
# three-letter currency code. Surrounding white space is ignored.
PRICE_PATTERN = r"^\s*\$?(\d+|\d{1,3}(?:,\d{3})+)(\.\d{1,2})?(?:\s*[A-Za-z]{3})?\s*$"

PRICE_TYPE = "decimal(18,2)"


def parse_price(text: Column | str) -> Column:
    """Parse nightly price text into ``decimal(18,2)``; anything else is null.

    ``'$1,234.50'`` gives 1234.50 and ``'900 MXN'`` 900.00, while
    ``'1.234,50'``, ``'-350'``, ``'N/D'`` and empty text give null. A value
    too large for the decimal type is null as well.
    """
    text = F.col(text) if isinstance(text, str) else text
    integer = F.regexp_replace(F.regexp_extract(text, PRICE_PATTERN, 1), ",", "")
    fraction = F.regexp_extract(text, PRICE_PATTERN, 2)
    number = F.concat(integer, fraction)
    return F.when(text.rlike(PRICE_PATTERN), number.try_cast(PRICE_TYPE))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database, so ``translate`` maps each such character
    to its base letter, as NFD decomposition followed by dropping combining
    marks would.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x10000):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(text: Column) -> Column:
    """Drop accents: precomposed letters map to their base, loose marks go."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(text, src, dst), r"\p{M}+", "")


def name_key(text: Column | str) -> Column:
    """Matching key of a zone, offence or borough name.

    Accents are dropped, the text is lower-cased, every run of characters
    other than ``a-z`` and ``0-9`` becomes one space, the ends are trimmed and
    one leading ``col `` or ``colonia `` is removed.
    ``' Col. PEÑÓN  del Río'`` gives ``'penon del rio'``. Null stays null.
    """
    text = F.col(text) if isinstance(text, str) else text
    # Only A-Z matter after the accents are gone. lower() would do the same, but its first call in each
    # executor builds case tables of all of Unicode, which can take most of a minute.
    key = F.translate(strip_accents(text), ascii_uppercase, ascii_lowercase)
    key = F.trim(F.regexp_replace(key, "[^a-z0-9]+", " "))
    return F.regexp_replace(key, "^(?:colonia|col) ", "")


def digits_of(key: Column | str) -> Column:
    """The sequence of digits in a name key, used to block fuzzy matches."""
    key = F.col(key) if isinstance(key, str) else key
    return F.regexp_replace(key, "[^0-9]", "")


def name_key_sql(expr: str) -> str:
    """The ``name_key`` rule as a SQL expression over ``expr`` (DuckDB dialect).

    Used by the reference SQL that tests restate the analyses with.
    """
    return (
        "regexp_replace(trim(regexp_replace(lower(strip_accents("
        f"{expr})), '[^a-z0-9]+', ' ', 'g')), '^(colonia|col) ', '')"
    )


def parse_price_sql(expr: str) -> str:
    """The ``parse_price`` rule as a SQL expression over ``expr`` (DuckDB dialect)."""
    p = PRICE_PATTERN
    return (
        f"CASE WHEN regexp_matches({expr}, '{p}') THEN TRY_CAST("
        f"replace(regexp_extract({expr}, '{p}', 1), ',', '') || regexp_extract({expr}, '{p}', 2)"
        " AS DECIMAL(18,2)) END"
    )
