"""Course-sales wide table: every cart line with its catalogue course and its order payment.

Four physical strategies give the same rows:

- ``plain``: two left joins; Spark picks the plan and adaptive execution splits skewed partitions.
- ``salted``: the catalogue is copied ``salts`` times and each cart line takes one copy chosen by a
  hash of its own columns, so a hot course is spread over ``salts`` tasks. The hash is of the
  data, not a random number, so retries and reruns give the same plan and rows.
- ``broadcast``: the catalogue goes whole to every task when its row count is below a bound;
  carts are then never shuffled for the course join.
- ``bucketed``: carts and payments stored in the same number of ``orderid`` buckets are joined
  bucket by bucket without a shuffle; the catalogue is then broadcast.

Matches are within day and site: a NULL course id matches nothing and an order id never matches
across sites or days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.sizing import BROADCAST_MAX_BYTES, bounded

DETAIL_COLUMNS = [
    "courseid", "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername", "edusubjectid",
    "edusubjectname", "teacherid", "teachername", "coursemanager", "money", "orderid", "cart_discount",
    "sellmoney", "cart_createtime", "pay_discount", "paymoney", "pay_createtime", "dt", "dn",
]
CATALOGUE_COLUMNS = DETAIL_COLUMNS[1:13]
DEFAULT_SALTS = 100


def _day(df: DataFrame, day: str | None) -> DataFrame:
    return df if day is None else df.where(F.col("dt") == F.lit(day))


def _catalogue(courses: DataFrame) -> DataFrame:
    return courses.select(
        F.col("courseid").alias("_cid"), *CATALOGUE_COLUMNS, F.col("dt").alias("_cdt"), F.col("dn").alias("_cdn")
    )


def _payments(pays: DataFrame) -> DataFrame:
    return pays.select(
        F.col("orderid").alias("_oid"), F.col("discount").alias("pay_discount"), "paymoney",
        F.col("createtime").alias("pay_createtime"), F.col("dt").alias("_pdt"), F.col("dn").alias("_pdn"),
    )


def _carts(carts: DataFrame) -> DataFrame:
    return carts.select(
        "courseid", "orderid", F.col("discount").alias("cart_discount"), "sellmoney",
        F.col("createtime").alias("cart_createtime"), "dt", "dn",
    )


def _course_match(extra: Column | None = None) -> Column:
    cond = (F.col("courseid") == F.col("_cid")) & (F.col("dt") == F.col("_cdt")) & (F.col("dn") == F.col("_cdn"))
    return cond if extra is None else cond & extra


def _pay_match() -> Column:
    return (F.col("orderid") == F.col("_oid")) & (F.col("dt") == F.col("_pdt")) & (F.col("dn") == F.col("_pdn"))


def sales_detail(courses: DataFrame, carts: DataFrame, pays: DataFrame, day: str | None) -> DataFrame:
    """Plain strategy: cart LEFT catalogue LEFT payment (``day=None``: every day at once)."""
    c = _carts(_day(carts, day))
    return (
        c.join(_catalogue(_day(courses, day)), _course_match(), "left")
        .join(_payments(_day(pays, day)), _pay_match(), "left")
        .select(*DETAIL_COLUMNS)
    )


def sales_detail_salted(courses: DataFrame, carts: DataFrame, pays: DataFrame, day: str | None,
                        salts: int = DEFAULT_SALTS) -> DataFrame:
    """Salted strategy: each catalogue row joined through ``salts`` copies."""
    c = _carts(_day(carts, day))
    salt = F.pmod(F.xxhash64(*[F.col(x) for x in c.columns]), F.lit(salts)).cast("int")
    c = c.withColumn("_salt", salt)
    cat = _catalogue(_day(courses, day)).withColumn("_csalt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (
        c.join(cat, _course_match(F.col("_salt") == F.col("_csalt")), "left")
        .join(_payments(_day(pays, day)), _pay_match(), "left")
        .select(*DETAIL_COLUMNS)
    )


def sales_detail_broadcast(courses: DataFrame, carts: DataFrame, pays: DataFrame, day: str | None,
                           max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast strategy; falls back to the salted plan when the catalogue exceeds ``max_bytes``."""
    cat = _catalogue(_day(courses, day))
    if not bounded(cat, max_bytes):
        return sales_detail_salted(courses, carts, pays, day)
    c = _carts(_day(carts, day))
    return (
        c.join(F.broadcast(cat), _course_match(), "left")
        .join(_payments(_day(pays, day)), _pay_match(), "left")
        .select(*DETAIL_COLUMNS)
    )


def sales_detail_bucketed(courses: DataFrame, bucketed_carts: DataFrame, bucketed_pays: DataFrame, day: str | None,
                          max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Bucketed strategy over tables bucketed by ``orderid`` (same bucket count in both).

    The session must allow co-partitioned joins on a subset of the join keys
    (``session.use_co_partitioned_bucket_joins``) for the cart-payment join to skip the shuffle.
    """
    c = _carts(_day(bucketed_carts, day)).hint("merge")
    joined = c.join(_payments(_day(bucketed_pays, day)), _pay_match(), "left")
    cat = _catalogue(_day(courses, day))
    cat = F.broadcast(cat) if bounded(cat, max_bytes) else cat
    return joined.join(cat, _course_match(), "left").select(*DETAIL_COLUMNS)


def course_sales_report(detail: DataFrame) -> DataFrame:
    """Per day, site and course of the sales wide table: cart lines, distinct orders, orders with
    a payment, and the amount sold (sum of ``sellmoney``).

    The distinct counts aggregate by order first, so the hot course is spread over its orders
    rather than gathered in one task.
    """
    paid = F.col("pay_createtime").isNotNull() | F.col("paymoney").isNotNull() | F.col("pay_discount").isNotNull()
    return (
        detail.groupBy("dt", "dn", "courseid", "coursename")
        .agg(
            F.count(F.lit(1)).alias("cart_lines"),
            F.countDistinct("orderid").alias("orders"),
            F.countDistinct(F.when(paid, F.col("orderid"))).alias("paid_orders"),
            F.sum("sellmoney").cast("decimal(38,4)").alias("sold"),
        )
        .select("courseid", "coursename", "cart_lines", "orders", "paid_orders", "sold", "dt", "dn")
    )


def order_payment_audit(carts: DataFrame, pays: DataFrame) -> DataFrame:
    """Per order: cart rows, payments, their amounts, and the amount that the daily sales table misses.

    That table joins a payment only to a cart row of the same order, day and site. Both logs are added
    up per order, day and site first, so a payment's match shows without a join. Rows that are equal
    in every column count once; rows without an order id are left out.
    """
    none, zero = F.lit(0).cast("long"), F.lit(0).cast("decimal(18,4)")
    keys = ["orderid", "dt", "dn"]
    cart_rows = carts.distinct().select(*keys, F.lit(1).cast("long").alias("cart"), none.alias("payment"), F.col("sellmoney").alias("sold"), zero.alias("paid"))
    pay_rows = pays.distinct().select(*keys, none.alias("cart"), F.lit(1).cast("long").alias("payment"), zero.alias("sold"), F.col("paymoney").alias("paid"))
    places = cart_rows.union(pay_rows).where("orderid IS NOT NULL").groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("cart", "payment", "sold", "paid")])
    missed = (F.col("cart") == 0) | F.col("dt").isNull() | F.col("dn").isNull()

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,4)")

    orders = places.groupBy("orderid").agg(
        F.sum("cart").alias("cart_rows"), F.sum("payment").alias("payments"),
        total(F.col("sold")).alias("cart_amount"), total(F.col("paid")).alias("paid_amount"),
        total(F.when(missed, F.col("paid"))).alias("missed_amount"),
        F.sum(F.when(missed, F.col("payment")).otherwise(none)).alias("missed"),
    )
    status = (
        F.when(F.col("cart_rows") == 0, "no_cart").when(F.col("payments") == 0, "unpaid")
        .when(F.col("missed") == 0, "matched").when(F.col("missed") == F.col("payments"), "missed").otherwise("partly_missed")
    )
    return orders.withColumn("status", status).drop("missed")
