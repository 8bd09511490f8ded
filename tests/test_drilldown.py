"""Totals at every level, buying spells, product knowledge, drift and file layout, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import random
from collections import defaultdict
from itertools import product
from statistics import median_low

from pyspark.sql import functions as F

from strata.operators.clustering import clustered
from strata.operators.materialize import checkpoint_dir
from strata.plans.bitemporal import product_history_as_known
from strata.plans.drift import delivery_drift, profile_of
from strata.plans.drilldown import _first_purchases, customer_buying_spells, sales_at_every_level
from strata.plans.gold import StarSchema, fact_sales
from strata.plans.load import write_fact_clustered
from strata.plans.silver import crm_prd_info
from strata.schemas import BRONZE, GOLD, SILVER


def day(n: int) -> dt.date:
    return dt.date(2013, 1, 1) + dt.timedelta(days=n)


def test_totals_at_every_level(spark):
    draw = random.Random(1)
    named = {1: ("Home", "Lamps", "P1"), 2: ("Home", "Lamps", "P2"), 3: ("Home", None, "P3"), 4: (None, None, "P4"), 5: (None, None, None)}
    rows = [
        ("SO", draw.choice([*named, None, 99]), draw.choice([1, 2, 3, None]), draw.choice([day(n * 40) for n in range(15)] + [None]), None, None,
         draw.choice([5, 7, None]), draw.choice([1, None]), 5)
        for _ in range(400)
    ]
    dims = [(k, k, n, "", "", c, s, "", 1, "", None) for k, (c, s, n) in named.items()]
    found = sales_at_every_level(spark.createDataFrame(rows, GOLD["fact_sales"]), spark.createDataFrame(dims, GOLD["dim_products"])).collect()
    groups = defaultdict(list)
    for r in rows:
        names, at = named.get(r[1], (None,) * 3), r[3]
        when = (at and at.year, at and at.replace(day=1))
        for (i, p), (j, t) in product(enumerate(["all", "category", "subcategory", "product"]), enumerate(["all", "year", "month"])):
            groups[(p, t, *names[:i], *[None] * (3 - i), *when[:j], *[None] * (2 - j))].append(r)

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    expected = {k: (len(g), len({r[2] for r in g} - {None}), total(r[7] for r in g), total(r[6] for r in g)) for k, g in groups.items()}
    assert {tuple(r)[:7]: tuple(r)[7:] for r in found} == expected
    assert len(found) == len(expected)


def test_first_purchases_add_up_to_customers(spark):
    months = [None, dt.date(2013, 1, 1), dt.date(2013, 2, 1), dt.date(2014, 1, 1)]
    rows = [(c, s, m) for c in (1, 2, None) for s in ("x", None) for i, m in enumerate(months) if (c, s, i) not in {(1, "x", 0), (2, None, 2)}] * 2
    marked = spark.createDataFrame(rows, "customer_key int, subcategory string, order_month date").withColumns(_first_purchases(["subcategory"], "s")).collect()
    for time, period in {"s all": lambda m: 0, "s year": lambda m: m and m.year, "s month": lambda m: m}.items():
        for group in {(r.subcategory, period(r.order_month)) for r in marked}:
            of_group = [r for r in marked if (r.subcategory, period(r.order_month)) == group]
            assert sum(r[time] for r in of_group) == len({r.customer_key for r in of_group} - {None})


def test_buying_spells(spark):
    def line(customer, order, at, sales=10):
        return (order, "P", customer, at, None, None, sales, 1, 10)

    rows = [
        line(1, "A", day(0)), line(1, "A", day(0)), line(1, "B", day(90), None), line(1, "C", day(181)), line(1, "C", day(150)),
        line(1, None, day(300)), line(1, "D", None), line(1, "D", None, None), line(2, "E", None, None), line(None, "F", day(3)),
        line(3, "G", day(400)), line(3, "H", day(0)), line(3, "G", day(0)),
    ]
    found = customer_buying_spells(spark.createDataFrame(rows, SILVER["crm_sales_details"])).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [
            (1, 1, day(0), day(181), None, 3, 5, 40), (1, 2, day(300), day(300), 119, 0, 1, 10), (1, None, None, None, None, 1, 2, 10),
            (2, None, None, None, None, 1, 1, None), (3, 1, day(0), day(0), None, 2, 2, 20), (3, 2, day(400), day(400), 400, 1, 1, 10),
        ],
        key=str,
    )


def test_buying_spells_put_lines_in_order_once(spark):
    draw = random.Random(5)
    dates = [None, *(dt.date(1969, 6, 1) + dt.timedelta(days=draw.randrange(1500)) for _ in range(80))]
    lines = [(draw.choice([None, *"ABCDEF"]), "P", draw.choice([None, *range(12)]), draw.choice(dates), None, None, draw.choice([None, 5, 7]), 1, 1) for _ in range(500)]
    expected = {}
    for customer in range(12):
        spell, last = 0, None
        for line in sorted((x for x in lines if x[2] == customer), key=lambda x: (x[3] is not None, x[3])):
            at = line[3]
            if at and (last is None or (at - last).days > 40):
                spell, pause = spell + 1, last and (at - last).days
                expected[customer, spell] = [at, at, pause, set(), 0, None]
            found = expected.setdefault((customer, spell if at else None), [None, None, None, set(), 0, None])
            found[1] = last = at
            found[3] |= {line[0]} - {None}
            found[4] += 1
            found[5] = found[5] if line[6] is None else (found[5] or 0) + line[6]
    spells = customer_buying_spells(spark.createDataFrame(lines, SILVER["crm_sales_details"]), 40)
    assert {(r[0], r[1]): [*r[2:]] for r in spells.collect()} == {k: [*v[:3], len(v[3]), *v[4:]] for k, v in expected.items()}
    plan = spells._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan  # so the lines are read and dealt out once


def test_product_knowledge_after_each_load(spark):
    draw = random.Random(3)

    def version(n):
        start = draw.choice([dt.datetime(2010 + n % 6, 7, 1), None, dt.datetime(2012, 7, 1)])
        # the sixth character of a key is dropped, so two keys may give one product
        return (draw.randint(1, 5), draw.choice(["AA-BB-P1", "AA-BB-P2", "AA-BB_P2", None]), draw.choice("xy"), 1, "M", start, None)

    loads = [[version(n) for n in range(draw.randint(0, 8))] for _ in range(6)]
    loads[4] = loads[2]  # a file sent again
    times = [None] + [dt.datetime(2014, 1, n) for n in range(1, 6)]
    first = spark.createDataFrame(loads[0], BRONZE["crm_prd_info"])
    later = [(*row, at) for rows, at in zip(loads[1:], times[1:]) for row in rows]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE["crm_prd_info"]) + ", delivered_at timestamp_ntz"
    found = [tuple(r) for r in product_history_as_known(first, spark.createDataFrame(later, columns)).collect()]
    for n, at in enumerate(times):
        raw = spark.createDataFrame(sum(loads[: n + 1], []), BRONZE["crm_prd_info"]).distinct()
        expected = {tuple(r) for r in crm_prd_info(raw).collect()}
        known = [r[:-2] for r in found if (r[-2] is None or at is not None and r[-2] <= at) and (r[-1] is None or at is None or r[-1] > at)]
        assert len(known) == len(set(known)) and set(known) == expected


def test_profiles_of_deliveries_merge(spark):
    draw = random.Random(4)
    files, rows = {}, []
    for delivery in range(4):
        numbers = [draw.choice([None, draw.randint(0, 3000 * (delivery + 1))]) for _ in range(3000 * (delivery != 2))]
        files[delivery] = numbers
        name, at = f"source_crm/cust_info_{delivery}.csv", dt.datetime(2014, 1, 1 + delivery // 2)
        texts = ["header", *("" if n is None else f"{n}" for n in numbers)]
        rows += [(0, delivery, name, at, i + 1, t if t == "header" else f"{t},K,,,,,") for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id bigint, delivery_id bigint, file_name string, delivered_at timestamp_ntz, line_number int, line string")
    found = {r.delivery_id: r for r in delivery_drift(spark, lines).filter("column_name = 'cst_id'").collect()}
    assert set(found) == {0, 1, 3}

    def close(numbers, rows, nulls, distinct, middle):
        known = sorted(n for n in numbers if n is not None)
        assert (rows, nulls) == (len(numbers), len(numbers) - len(known))
        assert abs(distinct - len(set(known))) <= 0.05 * len(set(known))
        if known:
            below, above = sum(n < middle for n in known), sum(n > middle for n in known)
            assert middle in known and max(below, above) <= 0.52 * len(known), (middle, median_low(known))
        else:
            assert middle is None

    for delivery, r in found.items():
        close(files[delivery], *tuple(r)[2:6])
        close(sum((files[d] for d in range(delivery)), []), *tuple(r)[6:])
    some = profile_of(spark.table("quality.delivery_profiles").filter("delivery_id IN (1, 3)")).filter("column_name = 'cst_id'").first()
    close(files[1] + files[3], *tuple(some)[2:])


def test_filters_skip_most_files(spark):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 50 > 0, F.date_add(F.lit(day(0)), (F.xxhash64("id", F.lit(1)) % 700).cast("int"))).alias("at"),
        F.when(F.col("id") % 9 > 0, F.xxhash64("id", F.lit(2)) % 1000).otherwise(5).alias("who"),  # one customer has a ninth of all rows
        F.when(F.col("id") % 70 > 0, F.xxhash64("id", F.lit(3)) % 300).alias("what"),
    )
    laid_out = clustered(rows, ["at", "who", "what"], 64).withColumn("part", F.spark_partition_id()).persist()
    assert laid_out.drop("part").exceptAll(rows).count() == 0 and laid_out.count() == 40_000
    parts = laid_out.groupBy("part").agg(F.count("*").alias("n"), *[f(c).alias(f"{c}_{f.__name__}") for c in rows.columns for f in (F.min, F.max)]).collect()
    assert len(parts) == 64 and max(p.n for p in parts) <= 0.05 * 40_000
    for c in rows.columns:
        values = [r[0] for r in rows.select(c).dropna().distinct().collect()]
        held = sum(p[f"{c}_min"] <= v <= p[f"{c}_max"] for v in values for p in parts if p[f"{c}_min"] is not None)
        assert held <= 0.5 * len(values) * len(parts)


def test_clustered_fact_is_written_once(spark):
    lines = spark.range(60_000).selectExpr(
        "'SO' || id AS sls_ord_num", "'P' || xxhash64(id, 1) % 200 AS sls_prd_key", "IF(id % 9 = 0, 5, abs(xxhash64(id, 2) % 1000)) AS sls_cust_id",
        "date_add(DATE'2024-01-01', CAST(abs(xxhash64(id, 3) % 700) AS INT)) AS sls_order_dt", "DATE'2026-01-01' AS sls_ship_dt",
        "CAST(NULL AS DATE) AS sls_due_dt", "1 AS sls_sales", "1 AS sls_quantity", "1 AS sls_price",
    )
    customers = spark.range(950).selectExpr("id + 1 AS customer_key", "id AS customer_id")
    products = spark.range(-190, 200).selectExpr("id + 191 AS product_key", "'P' || id AS product_number")
    star = StarSchema(customers, products, fact_sales(lines, products, customers))

    def copies() -> set[str]:
        return set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/tables/*"))

    before = copies()
    back = write_fact_clustered(spark, star, lines).persist()
    assert copies() == before
    assert back.drop("file_name").exceptAll(star.fact_sales).count() == 0 and back.count() == 60_000
    columns = ["order_date", "customer_key", "product_key"]
    files = back.groupBy("file_name").agg(F.count("*").alias("n"), *[f(c).alias(f"{c}_{f.__name__}") for c in columns for f in (F.min, F.max)]).collect()
    assert len(files) >= 64 and max(p.n for p in files) <= 0.05 * 60_000
    for c in columns:
        values = [r[0] for r in back.select(c).dropna().distinct().collect()]
        held = sum(p[f"{c}_min"] <= v <= p[f"{c}_max"] for v in values for p in files if p[f"{c}_min"] is not None)
        assert held <= 0.5 * len(values) * len(files)
