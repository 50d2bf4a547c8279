"""Cleaning and conforming of the raw feeds into star-schema rows.

Every operator takes and returns DataFrames.  Latest-version selection uses ``max_by``
aggregates, which combine partially on the map side, so a key with millions of versions never
lands whole in one task.  Lookups against the catalogue and the customer dimension are plain
equi-joins; Spark broadcasts the catalogue by its measured size and adaptive execution splits
skewed customer partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schema as S
from salesmart.functions.dates import parse_date_text, strip_edges, text_beside_date, whole_date_text
from salesmart.functions.money import ratio_half_up_decimal
from salesmart.functions.text import (
    DEFAULT_EMAIL_DOMAIN,
    blank_to_null,
    email_from_name,
    tidy_email,
    tidy_name,
)
from salesmart.session import saved

# Reasons a current sale is kept out of the fact table, in the order they are tested.
BAD_DATE = "bad_date"
UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_PRODUCT = "unknown_product"

# Reasons a customer version is kept out of the customer dimension, in the order they are tested.
MISSING_NAME = "missing_name"
BAD_JOIN_DATE = "bad_join_date"
DUPLICATE_EMAIL = "duplicate_email"


def nan_to_null(value: Column) -> Column:
    """NaN counts as missing, like NULL."""
    return F.when(~F.isnan(value), value)


def latest_version(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the values of ``columns`` from the row with the greatest ``order``.

    Rows equal in key and order must be copies, so there is no tie to break.  The maximum of a
    struct led by ``order`` is a partial (map-side) aggregate, so a key with millions of versions
    never arrives whole in one task.
    """
    picked = F.max(F.struct(order, *columns)).alias("v")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"v.{c}").alias(c) for c in columns + [order]])


# --------------------------------------------------------------------------- transactions

def dedupe_transactions(feed: DataFrame, with_versions: bool = True) -> DataFrame:
    """Current version of each sale: the row with the latest ``ingested_at`` per ``sale_id``.

    Re-deliveries (verbatim copies) collapse and later corrections win.  ``units_sold`` NaN
    becomes NULL and ``sale_date`` stays the raw text.  ``versions`` counts the distinct
    arrival times of the sale.

    ``total_price`` is picked by an aggregate of its own: few readers use it, and Spark leaves it out of
    the sort and the shuffle of all others.  A feed from :func:`split_sale_dates` keeps its ``parsed_date``.
    """
    dates = [c for c in ("parsed_date", "sale_date") if c in feed.columns]
    columns = ["customer_id", "product_id", "units_sold", *dates]
    picked = F.max(F.struct("ingested_at", *columns)).alias("v")
    aggs = [picked, F.max(F.struct("ingested_at", "total_price")).alias("priced")]
    if with_versions:
        aggs.append(F.count_distinct("ingested_at").alias("versions"))
    current = feed.groupBy("sale_id").agg(*aggs)
    out = [
        "sale_id",
        F.col("v.customer_id").alias("customer_id"),
        F.col("v.product_id").alias("product_id"),
        nan_to_null(F.col("v.units_sold")).alias("units_sold"),
        F.col("priced.total_price").alias("total_price"),
        *[F.col(f"v.{c}").alias(c) for c in dates],
        F.col("v.ingested_at").alias("ingested_at"),
    ]
    if with_versions:
        out.append("versions")
    return current.select(*out)


def split_sale_dates(feed: DataFrame) -> DataFrame:
    """Sales with ``parsed_date``, and ``sale_date`` only where the text says more than that date.

    Most texts are plain dates, so sales are sorted, shuffled and joined without them.
    """
    if "parsed_date" in feed.columns:
        return feed
    dated = feed.withColumn("parsed_date", parse_date_text(F.col("sale_date")))
    return dated.withColumn("sale_date", text_beside_date(F.col("sale_date"), F.col("parsed_date")))


def parse_sale_dates(feed: DataFrame) -> DataFrame:
    """Calendar date of every delivered sale record: one row per (sale_id, ingested_at).

    Copies are equal throughout, so the parsed rows of a (sale_id, ingested_at) pair are equal
    and ``distinct`` leaves one per pair.
    """
    return feed.select(
        "sale_id", "ingested_at", parse_date_text(F.col("sale_date")).alias("sale_date")
    ).distinct()


# --------------------------------------------------------------------------- customers

def tidy_customers(feed: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    """Latest version of each customer, tidied, with ``early_problem`` (missing_name or
    bad_join_date) set before the shared-address rule is applied."""
    latest = latest_version(
        feed, "customer_id", "updated_at", ["customer_name", "email", "segment", "joined_date"]
    )
    tidied = latest.select(
        "customer_id",
        tidy_name(F.col("customer_name")).alias("customer_name"),
        tidy_email(F.col("email")).alias("supplied_email"),
        F.coalesce(blank_to_null(F.col("segment")), F.lit(S.UNSEGMENTED)).alias("segment"),
        parse_date_text(F.col("joined_date")).alias("joined_date"),
    )
    return tidied.select(
        "customer_id",
        "customer_name",
        F.coalesce(
            F.col("supplied_email"),
            F.when(F.col("customer_name") != "", email_from_name(F.col("customer_name"), domain)),
        ).alias("email"),
        "segment",
        "joined_date",
        F.when(F.coalesce(F.col("customer_name"), F.lit("")) == "", F.lit(MISSING_NAME))
        .when(F.col("joined_date").isNull(), F.lit(BAD_JOIN_DATE))
        .alias("early_problem"),
    )


def shared_emails(tidied: DataFrame) -> DataFrame:
    """Addresses held by more than one customer without an earlier problem, with the holder count.

    A grouped count (combined on the map side), so one address held by millions is no hot task.
    """
    return (
        tidied.where(F.col("early_problem").isNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") > 1)
    )


def conform_customers(feed: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    """Customer dimension rows from the latest version of each customer, with a ``problem`` flag.

    Names are NFC-composed and white-space tidied (case kept).  A missing address is derived
    from the name.  A NULL or empty segment becomes ``Unsegmented``.  ``problem`` is the first of
    missing_name, bad_join_date and duplicate_email that applies, else NULL; every holder of an
    address shared among otherwise valid customers is flagged.
    """
    tidied = tidy_customers(feed, domain)
    shared = shared_emails(tidied).select("email", F.lit(True).alias("shared_email"))
    flagged = tidied.join(shared, "email", "left")
    return flagged.select(
        "customer_id",
        "customer_name",
        "email",
        "segment",
        "joined_date",
        F.coalesce(
            F.col("early_problem"),
            F.when(F.col("shared_email") & F.col("early_problem").isNull(), F.lit(DUPLICATE_EMAIL)),
        ).alias("problem"),
    )


def valid_customers(conformed: DataFrame) -> DataFrame:
    """The customer dimension: conformed rows without a problem."""
    return conformed.where(F.col("problem").isNull()).select(
        "customer_id", "customer_name", "email", "segment", "joined_date"
    )


# --------------------------------------------------------------------------- products

def distinct_products(feed: DataFrame) -> DataFrame:
    """One row per product (rows equal in product_id are verbatim copies); NaN price is NULL."""
    return feed.select(
        "product_id", "item_name", "category", nan_to_null(F.col("price")).alias("price")
    ).dropDuplicates(["product_id"])


def group_fill_values(df: DataFrame, column: str, by: str, scale: int = 4) -> DataFrame:
    """Per ``by`` group: known values of ``column``, their unweighted mean rounded half up to
    ``scale`` places (NULL when none is known), and the number of missing values."""
    known = F.col(column).cast(f"decimal(38,{scale})")
    return df.groupBy(by).agg(
        F.count(known).alias("known"),
        ratio_half_up_decimal(F.sum(known), F.count(known), scale=scale).alias("fill"),
        F.count_if(F.col(column).isNull()).alias("filled"),
    )


def impute_group_mean(df: DataFrame, column: str, by: str, scale: int = 4) -> DataFrame:
    """Fill a missing ``column`` with the mean of the known values of its ``by`` group.

    NaN counts as missing.  A group whose values are all missing keeps NULLs, which the
    completeness gate of a load then rejects.  The group means are one small aggregation joined
    back on the group key.
    """
    clean = df.withColumn(column, nan_to_null(F.col(column)) if _is_floating(df, column) else F.col(column))
    fills = group_fill_values(clean, column, by, scale).select(by, F.col("fill").alias("_fill"))
    filled = F.coalesce(F.col(column).cast(f"decimal(38,{scale})"), F.col("_fill"))
    return clean.join(fills, by, "left").withColumn(column, filled).drop("_fill").select(*df.columns)


def impute_median(df: DataFrame, column: str, truncate: bool = True) -> DataFrame:
    """Fill a missing ``column`` with the exact median of its known values (the mean of the two
    middle values for an even count), then truncate every value toward zero to an integer.

    The median is a scalar subquery projected once as a column.
    """
    clean = df.withColumn(column, nan_to_null(F.col(column)) if _is_floating(df, column) else F.col(column))
    median = clean.agg(F.median(column)).scalar()
    filled = F.coalesce(F.col(column), F.col("_median"))
    out = clean.withColumn("_median", median).withColumn(column, filled.cast("int") if truncate else filled)
    return out.drop("_median")


def normalize_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse free-text day columns into dates (NULL when unreadable)."""
    return df.withColumns({c: parse_date_text(F.col(c)) for c in columns})


def _is_floating(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("double", "float")


def impute_category_price(products: DataFrame) -> DataFrame:
    """Fill-in price per category: the unweighted mean of known prices, half up to 4 places.

    ``products`` are the distinct products.  ``fill_price`` is NULL when no price is known.
    """
    return group_fill_values(products, "price", "category", scale=4).select(
        "category",
        F.col("known").alias("known_products"),
        F.col("fill").cast(S.PRICE).alias("fill_price"),
        F.col("filled").alias("filled_products"),
    )


def conform_products(feed: DataFrame) -> DataFrame:
    """Product dimension: display name, known or category-mean price, and ``price_imputed``.

    Fails when a product's category has no known price at all.
    """
    products = distinct_products(feed)
    fills = impute_category_price(products).select("category", "fill_price")
    joined = products.join(fills, "category", "left")
    price = F.coalesce(F.col("price").cast(S.PRICE), F.col("fill_price"))
    return joined.select(
        "product_id",
        F.concat_ws(" ", F.col("category"), strip_edges(F.col("item_name"))).alias("product_name"),
        "category",
        F.when(price.isNull(), F.raise_error(
            F.concat(F.lit("no known price in category "), F.col("category"))
        )).otherwise(price).cast(S.PRICE).alias("price"),
        F.col("price").isNull().alias("price_imputed"),
    )


# --------------------------------------------------------------------------- units

def impute_median_units(current: DataFrame) -> DataFrame:
    """Exact median of the known ``units_sold`` of the current sales, its truncation, and how many
    current sales it fills.  One row."""
    return current.agg(
        F.median("units_sold").alias("median_units"),
        F.count_if(F.col("units_sold").isNull()).alias("rows_filled"),
    ).select(
        "median_units",
        F.col("median_units").cast("int").alias("fill_units"),
        "rows_filled",
    )


# --------------------------------------------------------------------------- checks and facts

def check_sales(current: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current sales with their parsed date, the buyer's join date, the product's price and the
    first rule each one breaks (``reason`` NULL for an accepted sale).

    ``customers`` is the customer dimension (valid rows only); ``products`` the product dimension.
    """
    buyers = customers.select("customer_id", "joined_date", F.lit(True).alias("known_customer"))
    catalogue = products.select(
        "product_id", "price", "price_imputed", F.lit(True).alias("known_product")
    )
    parsed = split_sale_dates(current)
    joined = parsed.join(buyers, "customer_id", "left").join(catalogue, "product_id", "left")
    joined = joined.withColumn("sale_date", whole_date_text(F.col("sale_date"), F.col("parsed_date")))
    reason = (
        F.when(F.col("parsed_date").isNull(), F.lit(BAD_DATE))
        .when(F.col("known_customer").isNull(), F.lit(UNKNOWN_CUSTOMER))
        .when(F.col("known_product").isNull(), F.lit(UNKNOWN_PRODUCT))
    )
    return joined.withColumn("reason", reason).drop("known_customer", "known_product")


def quarantine_transactions(checked: DataFrame) -> DataFrame:
    """Rejected current sales with the first rule they break."""
    return checked.where(F.col("reason").isNotNull()).select(
        "sale_id",
        "customer_id",
        "product_id",
        F.col("sale_date").alias("sale_date_text"),
        "reason",
    )


def clamp_to_join_date(sale_date: Column, joined_date: Column) -> Column:
    """The join date for a sale dated before its buyer joined, else the sale date.

    NULL dates stay NULL (``greatest`` would skip them), so a missing date is never invented.
    """
    return F.when(sale_date < joined_date, joined_date).otherwise(sale_date)


def accepted_sales(checked: DataFrame, fill_units: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted sales with units filled and truncated, the clamped date and the exact total, and
    the columns of ``checked`` named in ``keep``.

    ``fill_units`` may be a scalar subquery; it is projected once as a column, since every
    reference to a scalar subquery is planned as its own execution.

    Keeps the columns needed to explain each fact: ``original_date``, ``joined_date``,
    ``unit_price``, ``units_imputed``, ``price_imputed`` and, if ``checked`` has the feed's ``total_price``,
    ``stale_total``.
    """
    stale_total = [F.col("total_price").alias("stale_total")] if "total_price" in checked.columns else []
    units = F.coalesce(F.col("units_sold"), F.col("_fill_units")).cast("int")
    ok = checked.where(F.col("reason").isNull()).withColumn("_fill_units", fill_units)
    return ok.select(
        "sale_id",
        "customer_id",
        "product_id",
        units.alias("units_sold"),
        (units * F.col("price")).cast(S.PRICE).alias("total_price"),
        clamp_to_join_date(F.col("parsed_date"), F.col("joined_date")).alias("sale_date"),
        F.col("parsed_date").alias("original_date"),
        "joined_date",
        F.col("price").alias("unit_price"),
        *stale_total,
        F.col("units_sold").isNull().alias("units_imputed"),
        "price_imputed",
        *keep,
    )


FACT_COLUMNS = [f.name for f in S.FACT_SALES.fields]


@dataclass(frozen=True)
class StarSchema:
    """Lazily planned outputs of one load.

    ``sales`` carries the fact columns plus the explanatory columns of :func:`accepted_sales`;
    ``facts`` is the fact table proper.  ``current`` has its dates as :func:`split_sale_dates` gives them.
    """

    current: DataFrame
    conformed_customers: DataFrame
    customers: DataFrame
    products: DataFrame
    checked: DataFrame
    sales: DataFrame
    quarantine: DataFrame
    median: DataFrame

    def filled_from_checked(self) -> "StarSchema":
        """The same load with the median fill and the rejected sales taken from ``checked`` (one row
        per current sale, so the same values).  Used when ``checked`` is persisted, so neither needs
        a second pass over the feed.  The median is found once, not by every reader of the sales."""
        median = saved(impute_median_units(self.checked))
        sales = accepted_sales(self.checked, median.select("fill_units").scalar())
        return replace(self, sales=sales, median=median, quarantine=quarantine_transactions(self.checked))

    @property
    def facts(self) -> DataFrame:
        return self.sales.select(*FACT_COLUMNS)

    @property
    def dim_products(self) -> DataFrame:
        return self.products.select(*[f.name for f in S.DIM_PRODUCTS.fields])


def build_star_schema(
    transactions: DataFrame,
    customer_feed: DataFrame,
    product_feed: DataFrame,
    domain: str = DEFAULT_EMAIL_DOMAIN,
) -> StarSchema:
    """Plan the whole load: de-duplicate, conform, check, impute, clamp and price."""
    return star_schema_of(transactions, conform_customers(customer_feed, domain), conform_products(product_feed))


def star_schema_of(transactions: DataFrame, conformed: DataFrame, products: DataFrame) -> StarSchema:
    """Plan the load of sales for conformed customers and products.

    The median fill is a scalar subquery over the current sales (before rejection), so the plan
    has no cross join and the value is computed once per execution.
    """
    current = dedupe_transactions(split_sale_dates(transactions), with_versions=False)
    customers = valid_customers(conformed)
    checked = check_sales(current, customers, products)
    median = impute_median_units(current)
    fill = median.select("fill_units").scalar()
    sales = accepted_sales(checked, fill)
    return StarSchema(
        current=current,
        conformed_customers=conformed,
        customers=customers,
        products=products,
        checked=checked,
        sales=sales,
        quarantine=quarantine_transactions(checked),
        median=median,
    )
