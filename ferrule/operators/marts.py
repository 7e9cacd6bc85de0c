"""Sales and margin marts over the facts and dimensions.

Every mart is a full rebuild stamped with ``load_dttm``. Joins are equi-joins
on surrogate ids, so NULL ids match nothing; NULL group values form their own
group. Sums stay exact decimals.

Facts are aggregated with map-side combining before any join that would
multiply them (clients, products and the many-to-many margin join), so a hot
client or product never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.operators.keys import broadcast_if_small
from ferrule.session import checkpoint_root

HOUSE_BRAND = "ELMI"


def _stamp(df: DataFrame, run_ts: datetime) -> DataFrame:
    return df.withColumn("load_dttm", F.lit(run_ts).cast("timestamp"))


def _mean_rounded_2(sum_col: str, count_col: str):
    """Exact mean of a decimal column rounded to 2 places, half away from zero."""
    mean = F.col(sum_col) / F.col(count_col).cast("decimal(20,0)")
    return F.round(mean, 2).cast("decimal(19,2)")


def sales_brand_mart(
    sales: DataFrame, dates: DataFrame, products: DataFrame, clients: DataFrame, run_ts: datetime
) -> DataFrame:
    """Daily sales by brand, category, origin, EU analogue, client region and segment.

    Inner joins drop sales with unknown product, client or a 9999-12-31 date.
    avg_price is the unweighted mean of line prices rounded to 2 places.
    """
    joined = (
        sales.join(F.broadcast(dates.select("date_id", "year", "month")), "date_id")
        .join(
            broadcast_if_small(
                products.select("product_id", "brand", "category", "country_of_prod", "analog_eu_brand")
            ),
            "product_id",
        )
        .join(broadcast_if_small(clients.select("client_id", "region", "segment")), "client_id")
    )
    keys = ["date_id", "year", "month", "brand", "category", "country_of_prod", "analog_eu_brand", "region", "segment"]
    agg = joined.groupBy(*keys).agg(
        F.sum("quantity").cast("decimal(25,4)").alias("total_quantity"),
        F.sum("amount").cast("decimal(28,4)").alias("total_amount"),
        F.sum("price").alias("_psum"),
        F.count("price").alias("_pcnt"),
    )
    out = agg.withColumn("avg_price", _mean_rounded_2("_psum", "_pcnt")).drop("_psum", "_pcnt")
    return _stamp(out, run_ts)


def sales_warehouse_mart(sales: DataFrame, dates: DataFrame, warehouses: DataFrame, run_ts: datetime) -> DataFrame:
    """Daily quantity, amount and line count per warehouse ("orders" are lines)."""
    joined = sales.join(F.broadcast(dates.select("date_id", "year", "month")), "date_id").join(
        broadcast_if_small(
            warehouses.select("warehouse_id", "warehouse_code", "warehouse_name", "city", "country")
        ),
        "warehouse_id",
    )
    keys = ["date_id", "year", "month", "warehouse_code", "warehouse_name", "city", "country"]
    out = joined.groupBy(*keys).agg(
        F.sum("quantity").cast("decimal(25,4)").alias("total_quantity"),
        F.sum("amount").cast("decimal(28,4)").alias("total_amount"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return _stamp(out, run_ts)


def clients_performance_mart(
    clients: DataFrame, sales: DataFrame, products: DataFrame, run_ts: datetime, house_brand: str = HOUSE_BRAND
) -> DataFrame:
    """Per client: lines, first and last sale day, lifetime value, house-brand split.

    Only sales with a known product count. The 9999-12-31 date is kept in the
    first/last days. A NULL brand counts in neither split. A client without
    sales gets zeros and NULL dates.
    """
    brand = F.col("brand")
    per_client = (
        sales.join(broadcast_if_small(products.select("product_id", "brand")), "product_id")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.min("date_id").alias("first_order_date"),
            F.max("date_id").alias("last_order_date"),
            F.sum("amount").alias("_ltv"),
            F.sum(F.when(brand == house_brand, F.col("amount"))).alias("_house"),
            F.sum(F.when(brand.isNotNull() & (brand != house_brand), F.col("amount"))).alias("_other"),
        )
    )
    zero = F.lit(0).cast("decimal(28,4)")
    out = clients.select("client_id", "client_code", "client_name", "region", "segment").join(
        per_client, "client_id", "left"
    )
    out = out.select(
        "client_id",
        "client_code",
        "client_name",
        "region",
        "segment",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("total_orders"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("_ltv").cast("decimal(28,4)"), zero).alias("lifetime_value"),
        F.coalesce(F.col("_house").cast("decimal(28,4)"), zero).alias("elmi_amount"),
        F.coalesce(F.col("_other").cast("decimal(28,4)"), zero).alias("non_elmi_amount"),
        F.datediff("last_order_date", "first_order_date").cast("int").alias("days_between_first_last"),
    )
    return _stamp(out, run_ts)


def margin_by_product_mart(
    products: DataFrame, sales: DataFrame, purchases: DataFrame, run_ts: datetime
) -> DataFrame:
    """Per product: mean sales and purchase prices, their difference, totals.

    Every NULL (no rows or all NULL) becomes 0 before the difference, so an
    unsold product has a negative margin. No rounding.
    """

    def per_product(fact: DataFrame, prefix: str) -> DataFrame:
        return fact.groupBy("product_id").agg(
            F.sum("price").alias(f"_{prefix}_psum"),
            F.count("price").alias(f"_{prefix}_pcnt"),
            F.sum("amount").alias(f"_{prefix}_amount"),
            F.sum("quantity").alias(f"_{prefix}_qty"),
        )

    s = per_product(sales, "s")
    p = per_product(purchases, "p")
    base = products.select("product_id", "product_code", "product_name", "brand", "category", "country_of_prod")
    joined = base.join(s, "product_id", "left").join(p, "product_id", "left")

    def mean(prefix: str):
        return F.coalesce(
            (F.col(f"_{prefix}_psum").cast("double") / F.col(f"_{prefix}_pcnt")), F.lit(0.0)
        )

    out = joined.select(
        "product_id",
        "product_code",
        "product_name",
        "brand",
        "category",
        "country_of_prod",
        mean("s").alias("avg_sales_price"),
        mean("p").alias("avg_purchase_price"),
        (mean("s") - mean("p")).alias("avg_margin_per_unit"),
        F.coalesce(F.col("_s_amount"), F.lit(0)).cast("decimal(28,4)").alias("total_sales_amount"),
        F.coalesce(F.col("_p_amount"), F.lit(0)).cast("decimal(32,4)").alias("total_purchase_amount"),
        F.coalesce(F.col("_s_qty"), F.lit(0)).cast("decimal(25,4)").alias("total_sales_quantity"),
        F.coalesce(F.col("_p_qty"), F.lit(0)).cast("decimal(25,4)").alias("total_purchase_quantity"),
    )
    return _stamp(out, run_ts)


def margin_by_client_brand_mart(
    clients: DataFrame, sales: DataFrame, purchases: DataFrame, products: DataFrame, run_ts: datetime
) -> DataFrame:
    """Per client and brand: amounts and margin over every (sale, purchase) pair of a product.

    Pairing each sale with every purchase of its product inflates both totals;
    the numbers are kept that way on purpose (``margin_by_product_mart`` is the
    un-inflated view). The pairs are never built: sales are summed per
    (client, product) with their row and non-NULL counts, purchases per
    product, and each side's sum is weighted by the other side's count:

    * sales    = sum(s * pn)
    * purchase = sum(p * sn)
    * margin   = sum(s * pnn - p * snn) over groups with non-NULL amounts on both sides

    so the work is linear in the facts instead of quadratic per product.
    """
    s = sales.groupBy("client_id", "product_id").agg(
        F.count(F.lit(1)).alias("sn"), F.count("amount").alias("snn"), F.sum("amount").alias("s")
    )
    p = purchases.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("pn"), F.count("amount").alias("pnn"), F.sum("amount").alias("p")
    )
    pairs = (
        s.join(p, "product_id")
        .join(broadcast_if_small(products.select("product_id", "brand")), "product_id")
        .join(
            broadcast_if_small(clients.select("client_id", "client_code", "client_name", "region", "segment")),
            "client_id",
        )
    )
    both = (F.col("snn") > 0) & (F.col("pnn") > 0)
    agg = pairs.groupBy("client_id", "client_code", "client_name", "region", "segment", "brand").agg(
        F.sum(F.col("s") * F.col("pn")).alias("S"),
        F.sum(F.col("p") * F.col("sn")).alias("P"),
        F.sum(F.when(both, F.col("s") * F.col("pnn") - F.col("p") * F.col("snn"))).alias("M"),
    )
    zero = F.lit(0).cast("decimal(38,4)")
    ratio = (
        F.when(F.col("S") > 0, (F.col("S") - F.col("P")).cast("double") / F.col("S").cast("double"))
        .otherwise(F.lit(0.0))
    )
    out = agg.select(
        "client_id",
        "client_code",
        "client_name",
        "region",
        "segment",
        "brand",
        F.coalesce(F.col("S").cast("decimal(38,4)"), zero).alias("total_sales_amount"),
        F.coalesce(F.col("P").cast("decimal(38,4)"), zero).alias("total_purchase_amount"),
        F.coalesce(F.col("M").cast("decimal(38,4)"), zero).alias("total_margin"),
        ratio.alias("avg_margin_per_sale"),
    )
    return _stamp(out, run_ts)


def margin_at_purchase_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Monthly gross margin per product, each sale costed at the latest purchase price of its day.

    Both sides are first reduced to one row per product and day, so the search
    for the latest price runs over a product's days, however many lines it has.
    Of several prices on one day the highest counts. Lines without a cost,
    quantity or amount are counted but enter no sum.
    """
    full = F.col("quantity").isNotNull() & F.col("amount").isNotNull()
    sold = (
        sales.where(F.col("doc_date").isNotNull() & F.col("product_code").isNotNull())
        .groupBy("product_code", "doc_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(full).alias("full_lines"),
            F.sum(F.when(full, F.col("quantity"))).cast("decimal(22,4)").alias("quantity"),
            F.sum(F.when(full, F.col("amount"))).alias("amount"),
        )
    )
    bought = (
        purchases.where(F.col("doc_date").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_code", "doc_date")
        .agg(F.max("price").alias("price"))
    )
    until_day = Window.partitionBy("product_code").orderBy("doc_date").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        sold.join(bought, ["product_code", "doc_date"], "full")
        .withColumn("unit_cost", F.last("price", ignorenulls=True).over(until_day))
        .where(F.col("lines").isNotNull())
    )
    costed = F.col("unit_cost").isNotNull()
    months = days.groupBy(
        F.year("doc_date").alias("year"), F.month("doc_date").alias("month"), "product_code"
    ).agg(
        F.sum("lines").alias("lines"),
        F.sum(F.col("lines") - F.when(costed, F.col("full_lines")).otherwise(0)).alias("uncosted_lines"),
        F.coalesce(F.sum(F.when(costed, F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias("revenue"),
        F.round(F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0)), 4).cast("decimal(38,4)").alias("cost"),
    )
    return months.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,4)"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share a sales document, with their lift over chance.

    A product counts once per document. The (document, product) pairs are
    pinned first, since the pair join and all totals read them.
    """
    checkpoint_root(sales.sparkSession)
    baskets = sales.select("doc_id", "product_code").dropna().distinct().checkpoint()
    per_product = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("doc_id")).scalar()
    pairs = (
        baskets.withColumnRenamed("product_code", "product_a")
        .join(baskets.withColumnRenamed("product_code", "product_b"), "doc_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(per_product.toDF(f"product_{side}", f"documents_{side}"), f"product_{side}")
    by_chance = F.col("documents_a").cast("double") * F.col("documents_b")
    return pairs.select(
        "product_a", "product_b", "documents", "documents_a", "documents_b",
        (F.col("documents").cast("double") * total / by_chance).alias("lift"),
    )
