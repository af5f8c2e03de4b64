"""Table schemas and the JSON document shapes the extractors read."""

from pyspark.sql import types as T

# The 14 raw history columns the loader uses, in the order files usually hold them.
RAW_USED_COLUMNS = [
    "created_on", "l2", "l3", "rooms", "bedrooms", "bathrooms", "surface_total",
    "surface_covered", "price", "currency", "title", "description", "property_type",
    "operation_type",
]

HISTORY_COLUMNS = [
    "created_on", "neighborhood", "rooms", "bedrooms", "surface_covered", "bathrooms",
    "surface_total", "price", "currency", "property_type", "operation_type",
]

HISTORY_SCHEMA = T.StructType([
    T.StructField("created_on", T.DateType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("surface_covered", T.FloatType()),
    T.StructField("bathrooms", T.IntegerType()),
    T.StructField("surface_total", T.FloatType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("operation_type", T.StringType()),
])

LISTING_COLUMNS = [
    "url", "property_type", "price", "currency", "expenses", "total_surf", "covered_surf",
    "rooms", "bedrooms", "bathrooms", "address", "neighborhood", "garage", "page", "operation",
]

LISTING_INT_COLUMNS = [
    "price", "expenses", "total_surf", "covered_surf", "rooms", "bedrooms", "bathrooms",
    "garage", "page",
]

LISTING_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name in LISTING_INT_COLUMNS else T.StringType())
    for name in LISTING_COLUMNS
])

# Portal codes, as stored in the ``page`` column.
ZONAPROP, ARGENPROP, MELI = 0, 1, 2

# Portal 0: one posting inside the preloaded-state JSON array.
ZONAPROP_POSTING = (
    "url string, "
    "priceOperationTypes array<struct<operationType: struct<name: string>, "
    "prices: array<struct<amount: double, currency: string>>>>, "
    "expenses struct<amount: double>, "
    "mainFeatures struct<CFT100: struct<value: string>, CFT101: struct<value: string>, "
    "CFT1: struct<value: string>, CFT2: struct<value: string>, CFT3: struct<value: string>, "
    "CFT7: struct<value: string>>, "
    "realEstateType struct<name: string>, "
    "postingLocation struct<address: struct<name: string>, "
    "location: struct<label: string, name: string, parent: struct<name: string>>>"
)

# Portal 2: a search reply, and one element of a multi-get reply.
MELI_SEARCH = "paging struct<total: double>, results array<struct<id: string>>"
MELI_ENVELOPE = "code int, body string"
MELI_ITEM = (
    "permalink string, price double, currency_id string, "
    "location struct<neighborhood: struct<name: string>, address_line: string>, "
    "attributes array<struct<id: string, value_name: string>>"
)

# Exchange-rate quote and chat update.
FX_QUOTE = "blue struct<value_sell: double>"
CHAT_UPDATE = "message struct<chat: struct<id: string>, text: string, date: long>"
