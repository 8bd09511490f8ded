"""Fixed schemas of every warehouse table, bronze, silver and gold.

Schemas are declared, never inferred. Text columns are limited to
``VARCHAR_LIMIT`` characters in the tables the warehouse writes.
"""

from __future__ import annotations

from pyspark.sql import types as T

VARCHAR_LIMIT = 50

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_material_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _TS), ("prd_end_dt", _TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _I), ("sls_ship_dt", _I), ("sls_due_dt", _I),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I),
    ),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S)),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_px_cat_g1v2": _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

# Order in which the raw layer lists its tables (customers, products, sales,
# locations, demographics, categories).
BRONZE_TABLES = list(BRONZE)

SILVER: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _D), ("prd_end_dt", _D),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _D), ("sls_ship_dt", _D), ("sls_due_dt", _D),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I),
    ),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

SILVER_TABLES = list(SILVER)

# Audit column stamped on every silver row: one timestamp per load run.
LOAD_TS_COLUMN = "dwh_create_date"

GOLD: dict[str, T.StructType] = {
    "dim_customers": _schema(
        ("customer_key", _L), ("customer_id", _L), ("customer_number", _S),
        ("first_name", _S), ("last_name", _S), ("country", _S), ("marital_status", _S),
        ("gender", _S), ("birthdate", _D), ("create_date", _D),
    ),
    "dim_products": _schema(
        ("product_key", _L), ("product_id", _L), ("product_number", _S),
        ("product_name", _S), ("category_id", _S), ("category", _S), ("subcategory", _S),
        ("maintenance", _S), ("cost", _I), ("product_line", _S), ("start_date", _D),
    ),
    "fact_sales": _schema(
        ("order_number", _S), ("product_key", _L), ("customer_key", _L),
        ("order_date", _D), ("shipping_date", _D), ("due_date", _D),
        ("sales_amount", _I), ("quantity", _I), ("price", _I),
    ),
}

GOLD_TABLES = list(GOLD)


def text_columns(schema: T.StructType) -> list[str]:
    """Names of the string columns of a schema, in schema order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def ddl(schema: T.StructType, varchar: bool = True) -> str:
    """Column list for CREATE TABLE; text columns become VARCHAR(50)."""
    parts = []
    for f in schema.fields:
        if varchar and isinstance(f.dataType, T.StringType):
            parts.append(f"`{f.name}` VARCHAR({VARCHAR_LIMIT})")
        else:
            parts.append(f"`{f.name}` {f.dataType.simpleString()}")
    return ", ".join(parts)
