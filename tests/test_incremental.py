"""Silver kept up to date by deliveries equals a full load after each of them; fact rows lead back to their lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from strata.plans import incremental, silver
from strata.plans.gold import build_gold
from strata.plans.lineage import fact_source_lines
from strata.schemas import SILVER_TABLES
from strata.sources import landing

CUSTOMERS, PRODUCTS, SALES = "source_crm/cust_info_", "source_crm/prd_info_", "source_crm/sales_details_"
DEMOGRAPHICS, PLACES, CATEGORIES = "source_erp/CUST_AZ12_", "source_erp/LOC_A101_", "source_erp/PX_CAT_G1V2_"
#: Made-up deliveries, in the order of their ids: kind, day of arrival and data lines.
FILES = [
    (CUSTOMERS, 1, ["1,CU1,Ann,Lee,M,F,2020-01-05", "2,CU2,Bo,Ray,S,M,2020-01-05", "2,CU2,Bo,Ray,S,M,2020-01-05", ",CU9,No,Id,S,M,2020-01-01"]),
    (PRODUCTS, 1, ["7,AC-BR-X-1,Rack,10,R,01/07/11,", "7,AC-BR-X-1,Rack,10,R,01/07/11,", "8,AC-BR-X-2,Bag,,S,,"]),
    (SALES, 2, ["SO1,X-1,1,20140101,20140102,20140103,10,1,10", "SO1,X-2,2,20140101,20140102,20140103,5,1,5", "SO2,X-1,1,bad,,,1,1,1"]),
    # Customer 1 changes, 2 comes with an older record only, 3 is new.
    (CUSTOMERS, 3, ["1,CU1,Ann,Ray,M,F,2020-02-05", "2,CU2,Old,Ray,S,M,2019-01-05", "3,CU3,Cy,Fox,S,M,2020-02-05"]),
    # A newer record that is cleansed to the same row, but for its date; and a record without date, which wins.
    (CUSTOMERS, 3, ["3,CU3, Cy ,Fox,s,m,2020-02-05", "1,CU1,Ann,Ray,M,F,"]),
    (PRODUCTS, 4, ["9,AC-BR-X-1,Rack 2,12,R,01/07/13,", "8,AC-BR-X-2,Bag,,S,,"]),
    (PLACES, 4, ["CU-1,DE", "CU-2,US", "CU-1,FR"]),
    (DEMOGRAPHICS, 5, ["NASCU1,1980-01-01,F"]),
    (CATEGORIES, 5, ["AC_BR,Accessories,Racks,Yes"]),
    (SALES, 6, []),
    (SALES, 2, ["SO1,X-1,1,20140101,20140102,20140103,10,1,10", "SO1,X-9,77,20140101,20140102,20140103,5,1,5"]),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows, number = [], 0
    for delivery, (kind, day, data) in enumerate(FILES, 1):
        for place, line in enumerate(["header", *data], 1):
            number += 1
            rows.append((number, delivery, f"{kind}20200101_{delivery}.csv", dt.datetime(2020, 1, day), place, line))
    schema = "line_id bigint, delivery_id bigint, file_name string, delivered_at timestamp_ntz, line_number int, line string"
    return spark.createDataFrame(rows, schema).cache()


def full_load(lines, table: str) -> Counter:
    return Counter(map(tuple, silver.JOBS[table](landing.ingest(lines, table)).collect()))


def test_each_delivery_changes_what_a_full_load_would(spark, lines):
    expected, before, loaded = set(), {t: Counter() for t in SILVER_TABLES}, []
    for delivery, (kind, _, _) in sorted(enumerate(FILES, 1), key=lambda f: (f[1][1], f[0])):
        loaded.append(delivery)
        table = landing.FILE_KINDS[kind]
        now = full_load(lines.filter(lines.delivery_id.isin(loaded)), table)
        added, removed = now - before[table], before[table] - now
        expected.add((delivery, f"silver.{table}", added.total(), removed.total(), now.total()))
        before[table] = now
    # All at once, a few at a time, and anew after the first ones.
    assert set(map(tuple, incremental.load_deliveries(spark, lines, "delivered_together").collect())) == expected
    assert set(map(tuple, incremental.load_deliveries(spark, lines, "delivered_in_parts", at_once=4).collect())) == expected
    early = lines.filter("delivered_at < '2020-01-04'")
    assert incremental.load_deliveries(spark, early, "delivered_later").count() == 6
    assert set(map(tuple, incremental.load_deliveries(spark, lines, "delivered_later").collect())) == expected
    assert set(map(tuple, incremental.load_deliveries(spark, lines, "delivered_later").collect())) == expected
    for name in ("delivered_together", "delivered_in_parts", "delivered_later"):
        for table, rows in incremental.delivered_tables(spark, name).items():
            assert Counter(map(tuple, rows.collect())) == before[table], (name, table)
        assert incremental.delivery_layer(spark, name).table("load_rejects").count() == 1


def test_a_load_that_stops_changes_nothing(spark, lines, monkeypatch):
    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental.Layer, "publish", stop)
        with pytest.raises(RuntimeError):
            incremental.load_deliveries(spark, lines, "delivered_again")
    assert all(t.isEmpty() for t in incremental.delivered_tables(spark, "delivered_again").values())
    assert incremental.load_deliveries(spark, lines, "delivered_again").count() == len(FILES)
    assert incremental.delivered_tables(spark, "delivered_again")["crm_sales_details"].count() == 4


def test_fact_rows_lead_back_to_their_lines(spark, lines):
    found = fact_source_lines(lines).collect()
    fact = build_gold(silver.build_silver({t: landing.ingest(lines, t) for t in SILVER_TABLES})).fact_sales
    assert Counter((r.order_number, r.sales_amount) for r in found) == Counter(map(tuple, fact.select("order_number", "sales_amount").collect()))
    text = {r.line_id: r.line for r in lines.collect()}
    ids = {r.line: r.line_id for r in reversed(lines.orderBy("line_id").collect())}  # the least id of equal lines
    first = [r for r in found if text[r.sales_line_id].startswith("SO1,X-1,1,")]
    assert len(first) == 4  # sent twice, and two places of the customer
    assert {text[r.location_line_id] for r in first} == {"CU-1,DE", "CU-1,FR"}
    assert {r.customer_line_id for r in first} == {ids["1,CU1,Ann,Ray,M,F,"]}
    assert {r.product_line_id for r in first} == {ids["9,AC-BR-X-1,Rack 2,12,R,01/07/13,"]}
    assert {text[r.demographics_line_id] for r in first} == {"NASCU1,1980-01-01,F"}
    assert {text[r.category_line_id] for r in first} == {"AC_BR,Accessories,Racks,Yes"}
    second = [r for r in found if text[r.sales_line_id].startswith("SO1,X-2,2,")]
    assert {r.customer_line_id for r in second} == {ids["2,CU2,Bo,Ray,S,M,2020-01-05"]}
    lost = [r for r in found if text[r.sales_line_id].startswith("SO1,X-9")]
    assert len(lost) == 1 and lost[0][1:6] == (None,) * 5
