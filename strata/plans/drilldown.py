"""Sales totals at every level of the product and time hierarchies, and the buying spells of customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

PRODUCT_LEVELS = {"all": [], "category": ["category"], "subcategory": ["category", "subcategory"], "product": ["category", "subcategory", "product_number"]}
TIME_LEVELS = {"all": [], "year": ["order_year"], "month": ["order_year", "order_month"]}
MEASURES = ["lines", "quantity", "sales_amount"]


def _first_purchases(group: list[str], level: str) -> dict[str, Column]:
    """For each time level a 1 in just one row of a customer's in each ``group`` and period, else 0.

    Their sum over any rows of a group is its number of customers, so it adds up like the other totals.
    """
    history = Window.partitionBy("customer_key", *group).orderBy("order_month")
    earliest, before = F.row_number().over(history) == 1, F.lag("order_month").over(history)
    new = {
        "all": earliest,
        "year": earliest | ~F.year(before).eqNullSafe(F.year("order_month")),
        "month": earliest | ~before.eqNullSafe(F.col("order_month")),
    }
    return {f"{level} {time}": (F.col("customer_key").isNotNull() & first).cast("int") for time, first in new.items()}


def _totals(rows: DataFrame, product_levels: list[str]) -> DataFrame:
    """Sums of ``rows`` for each pair of one of ``product_levels`` and a time level."""
    columns = [*PRODUCT_LEVELS[product_levels[-1]], *TIME_LEVELS["month"]]
    sets = [[F.col(c) for c in (*PRODUCT_LEVELS[p], *t)] for p in product_levels for t in TIME_LEVELS.values()]

    def level(of: dict[str, list[str]], names: list[str]) -> Column:
        """The name of the lowest level whose column takes part in the group."""
        name = F.lit(names[0])
        for lower in names[1:]:
            name = F.when(F.grouping(of[lower][-1]) == 0, F.lit(lower)).otherwise(name)
        return name

    customers = [f"{p} {t}" for p in product_levels for t in TIME_LEVELS]
    sums = rows.groupingSets(sets, *columns).agg(
        level(PRODUCT_LEVELS, product_levels).alias("product_level"), level(TIME_LEVELS, list(TIME_LEVELS)).alias("time_level"),
        *[F.sum(c).alias(c) for c in (*MEASURES, *customers)],
    )
    of_level = [F.when(F.concat_ws(" ", "product_level", "time_level") == c, F.col(c)) for c in customers]
    missing = [F.lit(None).cast("string").alias(c) for c in PRODUCT_LEVELS["product"] if c not in columns]
    return sums.select("*", *missing, F.coalesce(*of_level, F.lit(0)).alias("customers")).select(
        "product_level", "time_level", *PRODUCT_LEVELS["product"], *TIME_LEVELS["month"], "lines", "customers", "quantity", "sales_amount"
    )


def sales_at_every_level(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Totals of the fact for each pair of a product level and a time level, one row for each group that has sales.

    A level groups by its own column and those of the levels above it; the columns below are
    NULL. NULL is also a value of its own (no product, no category, no date), which the level
    columns tell from a total. Each customer's first purchase in every group is marked once, so
    that customers add up from products and months to all levels, and lines are not multiplied
    by the number of levels. One customer may have very many lines: these are dealt by
    subcategory, and only the subcategories and months of a customer come together.
    """
    names = PRODUCT_LEVELS["product"]

    def number(columns: list[str]) -> Column:
        """The least key of the products with the same names; NULL, as for lines without a product, if they have none."""
        return F.when(F.coalesce(*columns).isNotNull(), F.min("product_key").over(Window.partitionBy(*columns)))

    numbers = {level: number(PRODUCT_LEVELS[level]).alias(level) for level in ("category", "subcategory", "product")}
    numbered = materialize(products.select("product_key", *numbers.values()))
    named = products.select("product_key", *names)
    detail = (
        fact.join(numbered, "product_key", "left")
        .select("customer_key", *numbers, F.trunc("order_date", "month").alias("order_month"), "quantity", "sales_amount")
        .repartition("customer_key", "subcategory")
        .groupBy("customer_key", *numbers, "order_month")
        .agg(F.count(F.lit(1)).alias("lines"), *[F.sum(F.col(c).cast("bigint")).alias(c) for c in MEASURES[1:]])
    )
    marked = materialize(
        detail.withColumns(_first_purchases(["subcategory", "product"], "product") | _first_purchases(["subcategory"], "subcategory"))
    )
    upper = marked.filter("`subcategory month` = 1").select("customer_key", "category", "subcategory", "order_month").repartition("customer_key")
    upper = upper.withColumns(_first_purchases(["category"], "category") | _first_purchases([], "all"))

    def by_month(rows: DataFrame, level: str, sums: list[str]) -> DataFrame:
        """Sums for each month and product or subcategory, with the names of the latter."""
        found = rows.groupBy(F.col(level).alias("of"), "order_month").agg(*[F.sum(c).alias(c) for c in sums])
        found = found.join(named, found["of"] == named["product_key"], "left")
        return found.select(*PRODUCT_LEVELS[level], F.year("order_month").alias("order_year"), "order_month", *sums)

    customers = {p: [f"{p} {t}" for t in TIME_LEVELS] for p in PRODUCT_LEVELS}
    sold = materialize(by_month(marked, "product", [*MEASURES, *customers["product"], *customers["subcategory"]]))
    above = [*MEASURES, *customers["subcategory"]]
    sections = sold.groupBy(*PRODUCT_LEVELS["subcategory"], *TIME_LEVELS["month"]).agg(*[F.sum(c).alias(c) for c in above])
    sections = sections.unionByName(by_month(upper, "subcategory", customers["category"] + customers["all"]), allowMissingColumns=True)
    return _totals(sections, ["all", "category", "subcategory"]).unionByName(_totals(sold, ["product"]))


def customer_buying_spells(sales: DataFrame, gap_days: int = 90) -> DataFrame:
    """Each customer's orders in spells: within one, an order date is at most ``gap_days`` after the one before.

    Lines without an order date form one more row of their customer, without number and dates.
    Dates within ``gap_days`` + 1 days in a row are always of one spell. So lines are summed up by
    periods of that length first, and a customer with very many lines is no more work to put in
    order than one who bought as often. An order counts in each period in which it has lines,
    unless the period before in which it had some (``seen``) is of the same spell.
    """

    def period(date: Column) -> Column:
        return F.floor(F.unix_date(date) / (gap_days + 1))

    date, numbered = F.col("sls_order_dt"), F.col("sls_ord_num").isNotNull()
    lines = sales.filter("sls_cust_id IS NOT NULL").select(
        "sls_cust_id", "sls_ord_num", "sls_order_dt", "sls_sales",
        F.when(~numbered, date).alias("unnumbered"),  # a customer may have very many of these lines; they needn't meet
    )
    order = Window.partitionBy("sls_cust_id", "sls_ord_num", "unnumbered").orderBy("sls_order_dt")
    lines = lines.withColumns({"earliest": F.row_number().over(order) == 1, "before": F.lag("sls_order_dt").over(order)})
    counts = numbered & (F.col("earliest") | ~period(F.col("before")).eqNullSafe(period(date)))
    periods = lines.groupBy("sls_cust_id", period(date).alias("period"), F.when(counts, period(F.col("before"))).alias("seen")).agg(
        F.min("sls_order_dt").alias("first"), F.max("sls_order_dt").alias("last"), F.count(F.when(counts, 1)).alias("orders"),
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("bigint")).alias("sales_amount"),
    )
    history = Window.partitionBy("sls_cust_id").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = periods.withColumn("pause", F.date_diff("first", F.max("last").over(history.rowsBetween(Window.unboundedPreceding, -1))))
    opens = F.col("first").isNotNull() & F.coalesce(F.col("pause") > gap_days, F.lit(True))
    periods = periods.withColumns({
        "spell": F.when(F.col("first").isNotNull(), F.count(F.when(opens, 1)).over(history).cast("int")),
        "since": F.max(F.when(opens, F.col("period"))).over(history),
        "pause": F.when(opens, F.col("pause")),
    })
    return periods.groupBy(F.col("sls_cust_id").alias("customer_id"), "spell").agg(
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"), F.max("pause").alias("days_since_previous"),
        F.sum(F.when(F.col("seen") >= F.col("since"), 0).otherwise(F.col("orders"))).alias("orders"),
        F.sum("lines").alias("lines"), F.sum("sales_amount").alias("sales_amount"),
    )
