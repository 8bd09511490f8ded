"""Parsing landed CSV lines into bronze rows, checked line by line on made-up files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from strata.plans.deliveries import delivery_summary
from strata.sources import landing
from strata.sources.files import read_csv_files
from strata.streaming.sales import cleanse_landed_sales

LINES_DDL = "line_id bigint, delivery_id bigint, file_name string, delivered_at timestamp_ntz, line_number int, line string"
AT = dt.datetime(2014, 1, 1, 8, 0)


def landed(spark, file_name, delivery_id, texts, first_id=0):
    rows = [(first_id + i, delivery_id, file_name, AT, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINES_DDL)


# Made-up customer file: header with a byte-order mark, CRLF endings, and one
# malformed line of each kind after valid ones.
CUSTOMER_FILE = [
    "﻿cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r",
    "501,KD501, Imre ,Vadas,M,M,2025-10-06\r",
    '502,KD502,"Kerr, Sr.","D""Arc",s,,2025-10-07\r',
    "503,KD503,,,,,\r",
    "504,KD504,Lene,Holt,M,F\r",
    "505,KD505,Lene,Holt,M,F,2025-10-07,extra\r",
    "x506,KD506,Lene,Holt,M,F,2025-10-07\r",
    "507,KD507,Lene,Holt,M,F,2025-02-30\r",
    '508,KD508,"Lene,Holt,M,F,2025-10-07\r',
    "509,KD509," + "x" * 51 + ",Holt,M,F,2025-10-07\r",
    "510,KD510,Zoë,長,M,F,2025-10-07\r",
    "",
]


def test_customer_lines_load_or_quarantine(spark):
    lines = landed(spark, "source_crm/cust_info_20251008_000007.csv", 7, CUSTOMER_FILE)
    loaded = {r["line_number"]: tuple(r)[:7] for r in landing.ingest(lines, "crm_cust_info").collect()}
    assert loaded == {
        2: (501, "KD501", " Imre ", "Vadas", "M", "M", dt.date(2025, 10, 6)),
        3: (502, "KD502", "Kerr, Sr.", 'D"Arc', "s", None, dt.date(2025, 10, 7)),
        4: (503, "KD503", None, None, None, None, None),
        11: (510, "KD510", "Zoë", "長", "M", "F", dt.date(2025, 10, 7)),
    }
    rejects = {r["line_number"]: r["reason"] for r in landing.ingest_rejects(lines).collect()}
    assert rejects == {
        5: "expected 7 fields, found 6",
        6: "expected 7 fields, found 8",
        7: "invalid integer in cst_id",
        8: "invalid date in cst_create_date",
        9: "malformed quoting",
        10: "text over 50 characters in cst_firstname",
    }


def test_product_dates_are_day_first_two_digit_years(spark):
    texts = [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r",
        "71,TE-ST-LAMP-1,Dynamo lamp,,R ,01/02/03,\r",
        "72,TE-ST-LAMP-2,Battery lamp,12,R ,28/12/07,27/12/08\r",
        "73,TE-ST-LAMP-3,Lamp,12,R ,12/28/07,\r",
    ]
    lines = landed(spark, "source_crm/prd_info_20251008_000003.csv", 3, texts)
    got = {r["line_number"]: (r["prd_cost"], r["prd_start_dt"], r["prd_end_dt"]) for r in landing.ingest(lines, "crm_prd_info").collect()}
    assert got == {
        2: (None, dt.datetime(2003, 2, 1), None),
        3: (12, dt.datetime(2007, 12, 28), dt.datetime(2008, 12, 27)),
    }
    assert [r["reason"] for r in landing.ingest_rejects(lines).collect()] == ["invalid date in prd_start_dt"]


def test_category_columns_by_position_despite_header(spark):
    texts = ["ID,CAT,SUBCAT,MAINTENANCE", "TE_LA,Test parts,Lamps,Yes", "TE_BE,Test parts,Bells, no"]
    lines = landed(spark, "source_erp/PX_CAT_G1V2_20251008_000009.csv", 9, texts)
    got = sorted(tuple(r)[:4] for r in landing.ingest(lines, "erp_px_cat_g1v2").collect())
    assert got == [("TE_BE", "Test parts", "Bells", " no"), ("TE_LA", "Test parts", "Lamps", "Yes")]


def test_unknown_file_kinds_are_quarantined(spark):
    lines = landed(spark, "source_crm/returns_20251008_000010.csv", 10, ["a,b", "1,2"])
    assert [r["reason"] for r in landing.ingest_rejects(lines).collect()] == ["unknown file kind"]


def test_stream_cleansing_matches_batch_rules(spark):
    texts = [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\r",
        "T1,LAMP-1,501,20150302,20150305,20150309,40,1,40\r",
        "T2,LAMP-2,502,0,20150305,99999999,90,2,-50\r",
        "T3,LAMP-2,502,20150302,20150305,20150309,abc,2,-50\r",
    ]
    lines = landed(spark, "source_crm/sales_details_20251008_000011.csv", 11, texts)
    silver, rejects = cleanse_landed_sales(lines)
    got = sorted(tuple(r) for r in silver.collect())
    assert got == [
        (11, 2, "T1", "LAMP-1", 501, dt.date(2015, 3, 2), dt.date(2015, 3, 5), dt.date(2015, 3, 9), 40, 1, 40),
        (11, 3, "T2", "LAMP-2", 502, None, dt.date(2015, 3, 5), None, 100, 2, 45),
    ]
    assert [(r["line_number"], r["reason"]) for r in rejects.collect()] == [(4, "invalid integer in sls_sales")]


def test_reject_reasons_count_every_quarantined_line(spark, odd_dir):
    from collections import Counter

    from strata import queries

    lines = queries.read_extract_lines(spark, odd_dir)
    rejects = landing.ingest_rejects(lines).collect()
    by_reason = Counter((landing_kind(r["file_name"]), r["reason"]) for r in rejects)
    got = {(r["source_table"], r["reason"]): r["rejected_lines"] for r in queries.ingest_reject_reasons(spark, odd_dir).collect()}
    assert got == dict(by_reason)


def landing_kind(file_name):
    for prefix, table in landing.FILE_KINDS.items():
        if file_name.startswith(prefix):
            return table
    return None


def test_csv_files_on_disk_number_their_lines(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    os.makedirs(f"{folder}/4/source_erp")
    with open(f"{folder}/4/source_erp/PX_CAT_G1V2_20250101_000004.csv", "w", encoding="utf-8", newline="") as file:
        file.write("ID,CAT,SUBCAT,MAINTENANCE\r\nTE_LA,Test parts,Lamps,Yes\r\n\r\nTE_BE,Test parts\r\nTE_HO,Test parts,Horns,No")
    lines = read_csv_files(spark, folder)
    got = sorted((r["delivery_id"], r["line_number"], r["line"]) for r in lines.collect())
    assert got == [
        (4, 1, "ID,CAT,SUBCAT,MAINTENANCE\r"), (4, 2, "TE_LA,Test parts,Lamps,Yes\r"), (4, 3, "\r"),
        (4, 4, "TE_BE,Test parts\r"), (4, 5, "TE_HO,Test parts,Horns,No"),
    ]
    loaded = sorted(tuple(r) for r in landing.ingest(lines, "erp_px_cat_g1v2").collect())
    assert loaded == [("TE_HO", "Test parts", "Horns", "No", 4, 5), ("TE_LA", "Test parts", "Lamps", "Yes", 4, 2)]
    assert [r["line_number"] for r in landing.ingest_rejects(lines).collect()] == [4]


def test_delivery_summary_finds_repeats(spark):
    header = "CID,CNTRY"
    files = [(1, [header, "A,DE", "B,US"]), (2, [header, "B,US", "A,DE"]), (3, [header, "A,DE", "B,US"]), (4, [header, "A"])]
    lines = None
    for n, texts in files:
        rows = [(n * 10 + i, n, f"source_erp/LOC_A101_{n}.csv", AT + dt.timedelta(days=n), i + 1, t) for i, t in enumerate(texts)]
        part = spark.createDataFrame(rows, LINES_DDL)
        lines = part if lines is None else lines.union(part)
    got = {r["delivery_id"]: (r["data_lines"], r["loaded_rows"], r["rejected_rows"], r["repeat_of"]) for r in delivery_summary(lines).collect()}
    # the second delivery has the same lines in another order, so it repeats nothing
    assert got == {1: (2, 2, 0, None), 2: (2, 2, 0, None), 3: (2, 2, 0, 1), 4: (1, 0, 1, None)}


def test_repeats_are_found_among_deliveries_of_the_same_lines(spark):
    a, b = "CU-1,DE", "CU-2,FR"
    orders = [[a, b], [b, a], [b, a], [a, b, a], [], [], [a, b]]
    lines = None
    for i, texts in enumerate(orders):
        part = landed(spark, f"source_erp/LOC_A101_2014010{i}_{i}.csv", i, ["CID,CNTRY", *texts])
        part = part.withColumn("delivered_at", F.lit(AT + dt.timedelta(days=i)))
        lines = part if lines is None else lines.unionAll(part)
    got = {r["delivery_id"]: r["repeat_of"] for r in delivery_summary(lines).collect()}
    assert got == {0: None, 1: None, 2: 1, 3: None, 4: None, 5: 4, 6: 0}
