"""Reusable cleansing expressions.

Each function takes and returns a ``Column`` and uses only Spark built-in
functions, so it stays inside whole-stage code generation. Comparisons follow
SQL three-valued logic: a comparison with a NULL operand is not true.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "n/a"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def normalized_code(c: str | Column) -> Column:
    """Code text as compared by the decoding rules: edge spaces removed, upper case."""
    return F.upper(strip_spaces(c))


def code_map(
    c: str | Column,
    mapping: Mapping[str, Iterable[str] | str],
    default: str | Column | None = NA,
) -> Column:
    """Decode a code column.

    ``mapping`` maps each target value to the code (or codes) that produce it;
    codes are compared after :func:`normalized_code`. Anything else, NULL
    included, gets ``default`` (a literal or a column).
    """
    key = normalized_code(c)
    expr = None
    for target, codes in mapping.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = key == codes[0] if len(codes) == 1 else key.isin(codes)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if expr is None else expr.otherwise(dflt)


# Decoding vocabularies of the silver layer: target value -> source codes.
MARITAL_STATUS = {"Married": "M", "Single": "S"}
CRM_GENDER = {"Female": "F", "Male": "M"}
PRODUCT_LINE = {"Mountain": "M", "Road": "R", "other_Sales": "S", "Touring": "T"}
ERP_GENDER = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
COUNTRY = {"Germany": "DE", "United States": ("US", "USA")}


def decode_country(c: str | Column) -> Column:
    """Country codes to names; blank or NULL to 'n/a'; any other text passes through
    exactly as delivered (case and padding kept)."""
    src = _col(c)
    blank = src.isNull() | (normalized_code(src) == "")
    return F.when(blank, F.lit(NA)).otherwise(code_map(src, COUNTRY, default=src))


def category_of_key(prd_key: str | Column) -> Column:
    """Category id inside a composite product key: characters 1-5, '-' replaced by '_'."""
    return F.replace(F.substring(_col(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def product_of_key(prd_key: str | Column) -> Column:
    """Product number inside a composite product key: character 7 to the end
    ('' when the key is shorter, NULL stays NULL)."""
    k = _col(prd_key)
    return F.substr(k, F.lit(7), F.greatest(F.length(k) - 6, F.lit(0)))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Drop a case-sensitive prefix when present; other values unchanged."""
    v = _col(c)
    return F.when(v.startswith(prefix), F.substr(v, F.lit(len(prefix) + 1), F.length(v))).otherwise(v)


def remove_char(c: str | Column, ch: str) -> Column:
    """Remove every occurrence of one character."""
    return F.replace(_col(c), F.lit(ch), F.lit(""))


def yyyymmdd_to_date(c: str | Column) -> Column:
    """Integer yyyymmdd to a date.

    NULL when the value is NULL, 0, its decimal text (minus sign included) is
    not 8 characters, or it spells no calendar date.
    """
    v = _col(c)
    text = v.cast("string")
    return F.when(
        v.isNull() | (v == 0) | (F.length(text) != 8), F.lit(None).cast("date")
    ).otherwise(F.try_to_date(text, "yyyyMMdd"))


def date_rejection_reason(c: str | Column) -> Column:
    """Why :func:`yyyymmdd_to_date` turns a non-NULL value into NULL, else NULL."""
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v == 0, F.lit("zero"))
        .when(F.length(v.cast("string")) != 8, F.lit("length"))
        .when(F.try_to_date(v.cast("string"), "yyyyMMdd").isNull(), F.lit("invalid_date"))
    )


def repaired_sales(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Sales amount recomputed as quantity x |price| when missing, non-positive or
    inconsistent; otherwise the raw amount."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def repaired_price(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Unit price derived from the raw (unrepaired) sales divided by quantity,
    truncated toward zero, when the raw price is missing or non-positive.
    A zero quantity that must divide raises, as integer division by zero does."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = F.call_function("div", s, q).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def null_if_after(c: str | Column, as_of: Column) -> Column:
    """NULL when the value lies after ``as_of`` (``as_of`` itself is kept)."""
    v = _col(c)
    return F.when(v > as_of, F.lit(None)).otherwise(v)


def untrimmed(c: str | Column) -> Column:
    """True when the text has leading or trailing U+0020 spaces (NULL for NULL)."""
    v = _col(c)
    return v != strip_spaces(v)
