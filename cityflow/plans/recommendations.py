"""What clients buy together, and what to offer them next (``invoice_lines``).

A purchase is an invoice line with an invoice, a product code and, where a
client matters, a client. Cancellations (invoice numbers starting with ``C``)
are no purchases. Clients, invoices and products are compared as written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators.grouping import shuffle_parallelism, top_k_per_group
from cityflow.plans.invoices import INVOICES, is_cancellation
from cityflow.session import use_utc
from cityflow.sources.tables import read_table, write_and_read

RECOMMENDED = 5
# Products scored in one pass over the clients, and scores held at once by a task.
PRODUCTS_AT_ONCE = 1 << 16
SCORES_AT_ONCE = 1 << 22


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, INVOICES).where(F.col("InvoiceNo").isNotNull() & ~is_cancellation())


# --- Recommendations --------------------------------------------------------------

def numbered(keys: DataFrame, id_column: str) -> DataFrame:
    """Distinct one-column ``keys`` with small whole numbers, as the factorisation needs them.

    Keys are numbered within many hash groups at once, so no task sees them all.
    """
    from pyspark.sql import Window

    key = keys.columns[0]
    groups = 4 * shuffle_parallelism(keys.sparkSession)
    group = F.pmod(F.xxhash64(key), F.lit(groups))
    place = F.row_number().over(Window.partitionBy("__group").orderBy(key)) - 1
    return write_and_read(keys.distinct().withColumn("__group", group)
                          .select(key, (place * groups + F.col("__group")).cast("int").alias(id_column)), "numbered")


def _best_unseen(products: np.ndarray, factors: np.ndarray, count: int):
    """Scores clients against a block of products and keeps each client's best unseen ones."""
    order = np.argsort(products)
    products, factors = products[order], factors[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(1, SCORES_AT_ONCE // len(products))
        for whole in batches:
            for start in range(0, len(whole), at_once):
                batch = whole.slice(start, at_once)
                taste = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
                scores = taste @ factors.T
                bought = batch.column("bought")
                client = np.repeat(np.arange(len(batch)), bought.value_lengths().to_numpy())
                bought = bought.flatten().to_numpy()
                place = np.minimum(np.searchsorted(products, bought), len(products) - 1)
                here = products[place] == bought
                scores[client[here], place[here]] = -np.inf
                best = np.argpartition(-scores, min(count, len(products)) - 1, axis=1)[:, :count]
                value = np.take_along_axis(scores, best, axis=1)
                row, column = np.nonzero(np.isfinite(value))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("client").take(pa.array(row)), pa.array(products[best[row, column]], pa.int32()),
                     pa.array(value[row, column].astype(float))], ["client", "product", "score"])
    return run


def recommend(purchases: DataFrame, count: int = RECOMMENDED, rank: int = 16, seed: int = 7) -> DataFrame:
    """The ``count`` products that suit each client best among those the client never bought.

    ``purchases`` has the columns client_id and stock_code; repeats change
    nothing. Tastes are learned by factorising the client-product table
    (alternating least squares on bought or not). Every client is then scored
    against a bounded block of products at a time, so neither the full table of
    scores nor all products are ever in one place. A client gets fewer rows only if
    fewer products are left.
    """
    spark = purchases.sparkSession
    pairs = write_and_read(purchases.select("client_id", "stock_code").distinct(), "purchases")
    clients, codes = numbered(pairs.select("client_id"), "client"), numbered(pairs.select("stock_code"), "product")
    empty = spark.createDataFrame([], "client_id string, recommendation_rank int, stock_code string, score double")
    products = codes.count()
    if not products:
        return empty
    known = write_and_read(pairs.join(clients, "client_id").join(codes, "stock_code").select(
        "client", "product", F.lit(1.0).cast("float").alias("bought")), "purchases")
    blocks = max(10, shuffle_parallelism(spark))
    model = ALS(userCol="client", itemCol="product", ratingCol="bought", implicitPrefs=True, rank=rank, maxIter=10,
                regParam=0.1, alpha=10.0, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks).fit(known)
    tastes = write_and_read(model.userFactors.withColumnRenamed("id", "client").join(
        known.groupBy("client").agg(F.collect_list("product").alias("bought")), "client"), "tastes")
    factors = write_and_read(model.itemFactors, "product-factors")
    passes, best = -(-products // PRODUCTS_AT_ONCE), None
    for i in range(passes):
        block = factors.where(F.pmod("id", F.lit(passes)) == i).toArrow()
        if len(block):
            vectors = np.stack(block.column("features").to_numpy())
            found = tastes.mapInArrow(_best_unseen(block.column("id").to_numpy(), vectors, count),
                                      "client int, product int, score double")
            best = found if best is None else best.union(found)
    ranked = top_k_per_group(best, ["client"], [F.col("score").desc(), F.col("product")], count, "recommendation_rank")
    return ranked.join(clients, "client").join(codes, "product").select(
        "client_id", "recommendation_rank", "stock_code", "score")


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products that each client has not bought yet, learned from what all clients bought."""
    bought = _purchases(spark, tables_dir).where(F.col("_c0").isNotNull() & F.col("StockCode").isNotNull())
    return recommend(bought.select(F.col("_c0").alias("client_id"), F.col("StockCode").alias("stock_code")))


# --- Products bought together --------------------------------------------------------

# Invoices with more products than this are counted in a way that never lists all their pairs.
LARGE_INVOICE = 1000
PARTS = 16


def _pairs_within(baskets: DataFrame) -> DataFrame:
    """Pairs of different products on each invoice; an invoice is spread over many tasks."""
    part = F.pmod(F.xxhash64("product"), F.lit(PARTS)).cast("int")
    a = baskets.select("invoice", F.col("product").alias("product_a"), part.alias("part"))
    b = baskets.select("invoice", F.col("product").alias("product_b"),
                       F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    return a.join(b, ["invoice", "part"]).where("product_a < product_b").select("invoice", "product_a", "product_b")


def bought_together(baskets: DataFrame, min_invoices: int = 2, large: int = LARGE_INVOICE) -> DataFrame:
    """Product pairs that at least ``min_invoices`` invoices hold, with confidence and lift.

    ``baskets`` has the columns invoice and product; repeats change nothing.
    Only products on ``min_invoices`` invoices can be in a pair. Pairs of ordinary
    invoices are listed and counted. A large invoice is looked up for those pairs
    instead; its other pairs matter only if enough large invoices hold them, so
    they are listed just for products on that many large invoices.
    """
    baskets = write_and_read(baskets.select("invoice", "product").distinct(), "baskets")
    times = write_and_read(baskets.groupBy("product").agg(F.count("*").alias("invoices")), "product-invoices")
    useful = baskets.join(times.where(F.col("invoices") >= min_invoices).select("product"), "product")
    sizes = useful.groupBy("invoice").agg(F.count("*").alias("size"))
    big = write_and_read(useful.join(sizes.where(F.col("size") > large).select("invoice"), "invoice"), "large-invoices")
    small = useful.join(sizes.where(F.col("size").between(2, large)).select("invoice"), "invoice")
    a, b = small.toDF("invoice", "product_a"), small.toDF("invoice", "product_b")
    pair = ["product_a", "product_b"]
    counted = a.join(b, "invoice").where("product_a < product_b").groupBy(*pair).agg(F.count("*").alias("n"))

    if not big.isEmpty():
        counted = write_and_read(counted, "pairs")
        in_large = (counted.select(*pair).join(big.toDF("invoice", "product_a"), "product_a")
                    .join(big.toDF("invoice", "product_b"), ["invoice", "product_b"]).select(*pair))
        often = big.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= min_invoices).select("product")
        only_large = _pairs_within(big.join(often, "product").select("invoice", "product")).select(*pair).join(
            counted.select(*pair), pair, "left_anti")
        more = in_large.union(only_large).groupBy(*pair).agg(F.count("*").alias("n"))
        counted = counted.union(more).groupBy(*pair).agg(F.sum("n").alias("n"))

    all_invoices = baskets.agg(F.count_distinct("invoice")).first()[0]
    together = (counted.where(F.col("n") >= min_invoices)
                .join(times.toDF("product_a", "invoices_a"), "product_a").join(times.toDF("product_b", "invoices_b"), "product_b"))
    n, of_a, of_b = (F.col(c).cast("double") for c in ("n", "invoices_a", "invoices_b"))
    return together.select(*pair, F.col("n").alias("invoices_together"), "invoices_a", "invoices_b",
                           (n / of_a).alias("confidence_ab"), (n / of_b).alias("confidence_ba"),
                           (n * F.lit(float(all_invoices)) / (of_a * of_b)).alias("lift"))


def products_bought_together(spark: SparkSession, tables_dir: str, min_invoices: int = 2) -> DataFrame:
    """Pairs of products bought on the same invoice, and how much more often than by chance."""
    lines = _purchases(spark, tables_dir).where(F.col("StockCode").isNotNull())
    return bought_together(lines.select(F.col("InvoiceNo").alias("invoice"), F.col("StockCode").alias("product")), min_invoices)
