"""Declared schemas of the input tables. Reading with a declared schema avoids
schema inference, prunes unlisted columns at the scan and ignores extra ones."""

from pyspark.sql import types as T

SHIPMENTS = T.StructType([
    T.StructField("shipment_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("awb", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("origin_city", T.StringType()),
    T.StructField("destination_city", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("benchmark_actual_weight", T.DoubleType()),
    T.StructField("benchmark_chargeable_weight", T.DoubleType()),
    T.StructField("benchmark_revenue", T.DoubleType()),
    T.StructField("pieces", T.IntegerType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SHIPMENT_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("declared_rows", T.LongType()),
])

SHIPMENT_CORRECTIONS = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("shipment_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("new_product", T.StringType()),
    T.StructField("new_actual_weight", T.DoubleType()),
    T.StructField("new_chargeable_weight", T.DoubleType()),
    T.StructField("new_revenue", T.DoubleType()),
    T.StructField("corrected_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

STATIONS = T.StructType([
    T.StructField("station_code", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("is_hub", T.BooleanType()),
    T.StructField("utc_offset_minutes", T.IntegerType()),
    T.StructField("opened_on", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_family", T.StringType()),
    T.StructField("temperature_controlled", T.BooleanType()),
    T.StructField("introduced_on", T.DateType()),
    T.StructField("handling_notes", T.StringType()),
])

TABLES = {
    "shipments": SHIPMENTS,
    "shipment_batches": SHIPMENT_BATCHES,
    "shipment_corrections": SHIPMENT_CORRECTIONS,
    "stations": STATIONS,
    "products": PRODUCTS,
}
