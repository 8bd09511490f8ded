"""Parse landed CSV files into bronze rows by fixed schemas, with quarantine.

The landing log holds one row per physical line of every delivered file
(``delivery_id`` names the file, ``line_number`` the line in it). Parsing is a
row-local expression over each line: no shuffle, no per-file task, so a file of
any size spreads over the whole cluster. The file kind comes from the name
prefix, which Spark pushes to the Parquet scan.

File rules shared by all kinds: line 1 is the header and is skipped (its names
are ignored; columns are taken by position); one trailing carriage return is
removed; lines then empty are skipped; fields are comma separated, a field in
double quotes may hold commas and writes a quote as two quotes; an unclosed or
stray quote rejects the line; an empty field is NULL; text is kept exactly.
A line loads only with the kind's exact field count, every typed field valid
and every text field at most ``VARCHAR_LIMIT`` characters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import BRONZE, VARCHAR_LIMIT

# File name prefix of each landed file kind and the bronze table it loads.
FILE_KINDS: dict[str, str] = {
    "source_crm/cust_info_": "crm_cust_info",
    "source_crm/prd_info_": "crm_prd_info",
    "source_crm/sales_details_": "crm_sales_details",
    "source_erp/CUST_AZ12_": "erp_cust_az12",
    "source_erp/LOC_A101_": "erp_loc_a101",
    "source_erp/PX_CAT_G1V2_": "erp_px_cat_g1v2",
}
PREFIX_OF = {table: prefix for prefix, table in FILE_KINDS.items()}

LINEAGE = ["delivery_id", "line_number"]

# One CSV field: a quoted run (quotes doubled inside) or unquoted text without
# commas or quotes. Possessive quantifiers keep the regex linear on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_OK = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf",({_FIELD})"


@dataclass(frozen=True)
class FieldFormat:
    """How one column is written in its file: ``text``, ``int``, ``bigint``,
    ``iso_date`` (yyyy-mm-dd) or ``dmy_timestamp`` (dd/mm/yy, year 20yy, midnight)."""

    kind: str


_TEXT, _INT, _BIGINT = FieldFormat("text"), FieldFormat("int"), FieldFormat("bigint")
_ISO_DATE, _DMY = FieldFormat("iso_date"), FieldFormat("dmy_timestamp")


def _formats(table: str) -> list[FieldFormat]:
    """Field formats in file order, from the bronze schema; the product dates are
    the one place where the file format is not the type's default."""
    out = []
    for f in BRONZE[table].fields:
        if isinstance(f.dataType, T.StringType):
            out.append(_TEXT)
        elif isinstance(f.dataType, T.LongType):
            out.append(_BIGINT)
        elif isinstance(f.dataType, T.IntegerType):
            out.append(_INT)
        elif isinstance(f.dataType, T.DateType):
            out.append(_ISO_DATE)
        elif isinstance(f.dataType, T.TimestampNTZType):
            out.append(_DMY)
        else:
            raise TypeError(f"no file format for {table}.{f.name}: {f.dataType}")
    return out


def source_table(file_name: Column) -> Column:
    """Bronze table loaded by a file of that name; NULL for unknown kinds."""
    expr = F.lit(None).cast("string")
    for prefix, table in reversed(list(FILE_KINDS.items())):
        expr = F.when(file_name.startswith(prefix), F.lit(table)).otherwise(expr)
    return expr


def data_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def with_line_text(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without one trailing CR) and ``is_data`` (not the header,
    not empty)."""
    text = data_text(F.col("line"))
    return lines.withColumn("text", text).withColumn(
        "is_data", (F.col("line_number") != 1) & (F.col("text") != "")
    )


_FORMAT_NAMES = {"int": "integer", "bigint": "integer", "iso_date": "date", "dmy_timestamp": "date"}


def parse_kind(lines: DataFrame, table: str) -> DataFrame:
    """Parse the data lines of one file kind.

    Returns every data line of that kind with its typed columns, the lineage
    columns and ``reason``: NULL when the line loads, else the first rule it
    breaks (quoting, field count, then fields in order).
    """
    schema = BRONZE[table]
    formats = _formats(table)
    n = len(formats)
    keep = ["line_id", "delivery_id", "file_name", "delivered_at", "line_number", "line"]
    kind = with_line_text(lines.filter(F.col("file_name").startswith(PREFIX_OF[table]))).filter("is_data")
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(_FIELD_AFTER_COMMA), F.lit(1))
    split = kind.select(
        *keep, F.col("text").rlike(_LINE_OK).alias("__quoting_ok"), fields.alias("__fields")
    )
    values = _once(
        split,
        keep,
        [F.col("__quoting_ok").alias("__quoting_ok"), F.size("__fields").alias("__found")]
        + [_unquote(F.get(F.col("__fields"), i)).alias(f"__val{i}") for i in range(n)],
    )
    typed_cols, checks = [], []
    for i, (f, fmt) in enumerate(zip(schema.fields, formats)):
        v = F.col(f"__val{i}")
        typed = _typed(f"__val{i}", fmt).cast(f.dataType)
        typed_cols.append(typed.alias(f.name))
        if fmt.kind == "text":
            ok = v.isNull() | (F.char_length(v) <= VARCHAR_LIMIT)
            why = f"text over {VARCHAR_LIMIT} characters in {f.name}"
        else:
            ok = v.isNull() | typed.isNotNull()
            why = f"invalid {_FORMAT_NAMES[fmt.kind]} in {f.name}"
        checks.append((ok, why))
    found = F.col("__found")
    reason = F.when(~F.col("__quoting_ok"), F.lit("malformed quoting")).when(
        found != n, F.concat(F.lit(f"expected {n} fields, found "), found.cast("string"))
    )
    for ok, why in checks:
        reason = reason.when(~ok, F.lit(why))
    return _once(values, keep, [*typed_cols, reason.alias("reason")]).select(
        *[f.name for f in schema.fields], *keep, "reason"
    )


def _once(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """Select ``keep`` plus ``exprs`` so that each expression is evaluated once per
    row. The one-element ``inline`` is a generator, which the optimizer does not
    merge into later projections or filters, so the expressions are not copied
    into every place that reads them (which would repeat the regex work and can
    overflow generated code)."""
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def _unquote(raw: Column) -> Column:
    """Field value: NULL when empty, outer quotes removed and doubled quotes undone
    when quoted, else the text exactly."""
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw == "", F.lit(None).cast("string"))
        .when(raw.startswith('"'), F.regexp_replace(inner, '""', '"'))
        .otherwise(raw)
    )


def _typed(name: str, fmt: FieldFormat) -> Column:
    """The value converted to its column type; NULL when absent or invalid."""
    v = F.col(name)
    if fmt.kind == "text":
        return v
    if fmt.kind in ("int", "bigint"):
        return F.when(v.rlike(r"^-?[0-9]+\z"), F.expr(f"try_cast(`{name}` AS {fmt.kind})"))
    if fmt.kind == "iso_date":
        return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.expr(f"try_to_date(`{name}`, 'yyyy-MM-dd')"))
    parts = r"^([0-9]{2})/([0-9]{2})/([0-9]{2})\z"
    return F.when(
        v.rlike(parts),
        F.try_make_timestamp_ntz(
            F.regexp_extract(v, parts, 3).cast("int") + 2000,
            F.regexp_extract(v, parts, 2).cast("int"),
            F.regexp_extract(v, parts, 1).cast("int"),
            F.lit(0), F.lit(0), F.lit(0),
        ),
    )


def loaded(parsed: DataFrame, table: str) -> DataFrame:
    """Rows that load: the bronze columns plus ``delivery_id`` and ``line_number``."""
    cols = [f.name for f in BRONZE[table].fields]
    return parsed.filter(F.col("reason").isNull()).select(*cols, *LINEAGE)


REJECT_COLUMNS = ["line_id", "delivery_id", "file_name", "line_number", "line", "reason"]


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of one parsed kind."""
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def unknown_kind_lines(lines: DataFrame) -> DataFrame:
    """Data lines of files whose name matches no known kind: all quarantined."""
    known = None
    for prefix in FILE_KINDS:
        c = F.col("file_name").startswith(prefix)
        known = c if known is None else known | c
    return (
        with_line_text(lines.filter(~known))
        .filter("is_data")
        .withColumn("reason", F.lit("unknown file kind"))
        .select(*REJECT_COLUMNS)
    )


def ingest(lines: DataFrame, table: str) -> DataFrame:
    """Bronze rows of one table from the landing log."""
    return loaded(parse_kind(lines, table), table)


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Every landed data line that no ingest loads, with the first rule it breaks."""
    out = unknown_kind_lines(lines)
    for table in FILE_KINDS.values():
        out = out.unionByName(rejected(parse_kind(lines, table)))
    return out

