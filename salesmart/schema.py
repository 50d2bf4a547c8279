"""Declared schemas of the raw feeds and of the star-schema tables, plus persona names."""

from pyspark.sql import types as T

TRANSACTION_FEED = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("units_sold", T.DoubleType()),
    T.StructField("total_price", T.DoubleType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CUSTOMER_FEED = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("joined_date", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PRODUCT_FEED = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

RFM_CENTRES = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("recency", T.DoubleType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("monetary", T.DoubleType()),
])

FEEDS = {
    "transaction_feed": TRANSACTION_FEED,
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "rfm_centres": RFM_CENTRES,
}

PRICE = T.DecimalType(18, 4)

DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customer_name", T.StringType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("segment", T.StringType(), False),
    T.StructField("joined_date", T.DateType(), False),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_name", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("price", PRICE, False),
])

FACT_SALES = T.StructType([
    T.StructField("sale_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("units_sold", T.IntegerType(), False),
    T.StructField("total_price", PRICE, False),
    T.StructField("sale_date", T.DateType(), False),
])

STAR_TABLES = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_sales": FACT_SALES,
}

# Primary key of each stored table.
TABLE_KEYS = {
    "dim_customers": ["customer_id"],
    "dim_products": ["product_id"],
    "fact_sales": ["sale_id"],
}

# Columns that must be unique besides the key.
TABLE_UNIQUE = {"dim_customers": ["email"]}

# Nullable map coordinates the segmentation job adds to dim_customers.
PCA_COLUMNS = ["pca_1", "pca_2"]

# Persona names, and the segment of a customer who has never been scored.
VIP = "VIP Champions"
LOYAL = "Loyal Customers"
NEW = "New Customers"
AT_RISK = "At Risk / Hibernating"
PERSONAS = [VIP, LOYAL, NEW, AT_RISK]
UNSEGMENTED = "Unsegmented"

# Values of columns that a batch of rows may leave out.
COLUMN_DEFAULTS = {"segment": UNSEGMENTED}

# Feature order of the RFM model.
FEATURES = ["recency", "frequency", "monetary"]
