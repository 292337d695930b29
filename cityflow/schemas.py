"""Declared schemas of the inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 fields of a message, in declared order. JSON keys match these names
# case-sensitively; undeclared keys are ignored.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("userid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("screenName", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followersCount", T.IntegerType()),
    T.StructField("retweetCount", T.IntegerType()),
    T.StructField("favoriteCount", T.IntegerType()),
    T.StructField("Zipcode", T.StringType()),
    T.StructField("ZipCodeType", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
])
MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

# Orders: the declared 11 fields, typed.
ORDER_SCHEMA = T.StructType([
    T.StructField("orderid", T.LongType()),
    T.StructField("customerid", T.LongType()),
    T.StructField("campaignid", T.IntegerType()),
    T.StructField("orderdate", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("paymenttype", T.StringType()),
    T.StructField("totalprice", T.DoubleType()),
    T.StructField("numorderlines", T.IntegerType()),
    T.StructField("numunit", T.IntegerType()),
])
ORDER_FIELDS = [f.name for f in ORDER_SCHEMA.fields]

# Spark's topic (Kafka) source layout; landed record tables share it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ORDER_LINE_FIELDS = ["orderlineid", "orderid", "productid", "shipdate", "billdate",
                     "unitprice", "numunits", "totalprice"]
PRODUCT_FIELDS = ["PRODUCTID", "PRODUCTNAME", "PRODUCTGROUPCODE", "PRODUCTGROUPNAME",
                  "INSTOCKFLAG", "FULLPRICE"]
INVOICE_FIELDS = ["_c0", "InvoiceNo", "StockCode", "Description", "Quantity",
                  "InvoiceDate", "UnitPrice", "Country"]
