"""Named queries: each takes a Spark session and the folder of raw feeds and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Queries that only report are lazy
plans over the feeds; queries whose point is a write (loads, write-back, exports, appends) run
the job into a fresh folder under the cluster's checkpoint folder and return what was stored.
Persona-dependent reports score buyers with the saved model in ``rfm_centres``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schema as S
from salesmart.functions.dates import month_text
from salesmart.operators import approx as A
from salesmart.operators import behaviour, restatement
from salesmart.operators import clustering as C
from salesmart.operators import cleaning as K
from salesmart.operators import quality as Q
from salesmart.operators import reports as R
from salesmart.operators import duplicates, recommendations, sequences
from salesmart.operators.features import Z_COLUMNS, rfm_features as _rfm, sales_totals, standardize as _standardize
from salesmart.operators.projection import axes_frame, fit_axes, project
from salesmart.plans import export as E
from salesmart.plans import returning_buyers
from salesmart.plans import segment as G
from salesmart.plans.load import LoadInterrupted, load_feeds, load_star_schema as _load
from salesmart.plans.persona_history import persona_transitions, store_personas
from salesmart.session import run_folder, saved
from salesmart.sources.feeds import read_feed, read_feeds
from salesmart.sources.models import load_model, save_model
from salesmart.sources.store import RepeatedKeys, StarStore, StoreError

AS_OF = "2025-06-30"


# --------------------------------------------------------------------------- shared plans

def _star(spark: SparkSession, source_dir: str) -> K.StarSchema:
    feeds = read_feeds(spark, source_dir)
    return K.build_star_schema(feeds.transactions, feeds.customers, feeds.products)


def _stored_facts(star: K.StarSchema) -> DataFrame:
    """The facts, checkpointed: for queries that run several actions over them."""
    return saved(star.facts)


def _saved_centres(spark: SparkSession, source_dir: str) -> dict[int, C.Centre]:
    return C.centres_from_frame(read_feed(spark, source_dir, "rfm_centres"))


class _SavedModel:
    """Buyers scored with the saved centres: the model behind every persona report.

    Built from the feeds, or from the tables of a loaded ``store`` when one is given.  Personas
    and map axes are computed on first use, so a report pays only for what it shows.  Reports that
    read sales as well as scores name what they need per customer in ``sales_by`` (month, category or
    nothing more); scores and report then share those sums.  ``with_facts`` shares a copy of every sale.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: StarStore | None = None, with_facts: bool = False, sales_by: list[str] | None = None):
        if store is None:
            star = _star(spark, source_dir)
            self.facts = _stored_facts(star) if with_facts else star.facts
            if sales_by is not None:
                sales = star.facts.withColumn("month", month_text(F.col("sale_date")))
                if "category" in sales_by:
                    sales = sales.join(star.products.select("product_id", "category"), "product_id")
                self.facts = saved(sales_totals(sales, *sales_by))
            self.dim_customers = star.customers
            self.products = star.products
            self.dim_products = star.dim_products
        else:
            self.facts = store.read("fact_sales")
            self.dim_customers = store.read("dim_customers")
            self.products = self.dim_products = store.read("dim_products")
        self.buyers = G.prepare_buyers(self.facts)
        self.centres = _saved_centres(spark, source_dir)

    @cached_property
    def personas(self) -> dict[int, str]:
        try:
            return C.persona_map_from_profile(C.cluster_profile(self.assigned()))
        except C.PersonaError as err:
            raise G.SegmentationError(str(err)) from err

    @cached_property
    def bundle(self):
        return G.bundle_of(self.buyers.moments, self.centres, fit_axes(self.buyers.scaled), self.personas)

    def assigned(self) -> DataFrame:
        return C.assign_clusters(self.buyers.scaled, self.centres)

    def labelled(self) -> DataFrame:
        return C.label_customers(self.assigned(), self.personas)

    def scored(self) -> DataFrame:
        return G.score(self.buyers.scaled, self.bundle)

    def customers(self, with_map: bool = False) -> DataFrame:
        """The customer dimension after write-back: buyers get their persona and, with
        ``with_map``, their map coordinates (NULL for everyone else)."""
        if with_map:
            updates = self.scored().select("customer_id", F.col("segment").alias("new_segment"), "pca_1", "pca_2")
        else:
            updates = self.labelled().select("customer_id", F.col("segment").alias("new_segment"))
        columns = ["pca_1", "pca_2"] if with_map else []
        return self.dim_customers.join(updates, "customer_id", "left").select(
            "customer_id", "customer_name", "email",
            F.coalesce(F.col("new_segment"), F.col("segment")).alias("segment"),
            "joined_date", *columns,
        )


def _loaded(spark: SparkSession, source_dir: str, purpose: str) -> StarStore:
    return _load(spark, source_dir, run_folder(spark, purpose)).store


# --------------------------------------------------------------------------- load and cleaning

def load_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole load and return the stored fact table."""
    return _loaded(spark, source_dir, "load").read("fact_sales")


def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed current customer versions with their problem flag."""
    return K.conform_customers(read_feed(spark, source_dir, "customer_feed"))


def conform_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension with filled prices."""
    return K.conform_products(read_feed(spark, source_dir, "product_feed"))


def dedupe_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every sale."""
    return K.dedupe_transactions(read_feed(spark, source_dir, "transaction_feed"))


def parse_sale_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed sale date of every delivered record."""
    return K.parse_sale_dates(read_feed(spark, source_dir, "transaction_feed"))


def quarantine_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejected current sales, with the first rule each breaks, to a quarantine table
    and return what was stored."""
    store = StarStore(spark, run_folder(spark, "quarantine"))
    store.overwrite("quarantine_sales", _star(spark, source_dir).quarantine)
    return store.read("quarantine_sales")


def impute_category_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in price per category."""
    return K.impute_category_price(K.distinct_products(read_feed(spark, source_dir, "product_feed")))


def impute_median_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median units fill value and the sales it fills."""
    current = K.dedupe_transactions(read_feed(spark, source_dir, "transaction_feed"), with_versions=False)
    return K.impute_median_units(current)


def clamp_to_join_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable sales of valid customers with the date clamped to the join date."""
    checked = _star(spark, source_dir).checked
    eligible = checked.where(F.col("parsed_date").isNotNull() & F.col("joined_date").isNotNull())
    clamped = K.clamp_to_join_date(F.col("parsed_date"), F.col("joined_date"))
    return eligible.select(
        "sale_id", "customer_id",
        F.col("parsed_date").alias("original_date"),
        "joined_date",
        clamped.alias("sale_date"),
        (clamped != F.col("parsed_date")).alias("moved"),
    )


def price_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted sales priced from the cleaned catalogue, beside the stale feed total."""
    return _star(spark, source_dir).sales.select(
        "sale_id", "product_id", "units_sold", "unit_price", "total_price", "stale_total"
    )


# --------------------------------------------------------------------------- features and model

def rfm_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every buyer."""
    return _rfm(_star(spark, source_dir).facts)


def rfm_features_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores as they stood at the end of the as-of day."""
    return _rfm(_star(spark, source_dir).facts, as_of=AS_OF)


def standardize_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scores of the buyers' features."""
    return _standardize(_rfm(_star(spark, source_dir).facts)).select("customer_id", *Z_COLUMNS)


def assign_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest saved centre of every buyer."""
    return _SavedModel(spark, source_dir).assigned().select("customer_id", "cluster_id", "distance")


def variance_explained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the buyers' scaled variation the saved clusters explain."""
    model = _SavedModel(spark, source_dir)
    return C.variance_explained(model.buyers.scaled, model.centres)


def cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and unscaled means of each saved cluster."""
    return C.cluster_profile(_SavedModel(spark, source_dir).assigned())


def persona_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persona of each saved cluster."""
    model = _SavedModel(spark, source_dir)
    return C.persona_frame(spark, model.personas)


def label_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster and persona of every buyer."""
    return _SavedModel(spark, source_dir).labelled().select("customer_id", "cluster_id", "segment")


def segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per persona."""
    return R.segment_counts(_SavedModel(spark, source_dir).labelled())


def persona_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and mean features of each persona."""
    return R.persona_profile(_SavedModel(spark, source_dir).labelled())


def kmeans_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best of ten k-means++ restarts with k = 4 over the buyers' z-scores."""
    buyers = G.prepare_buyers(_star(spark, source_dir).facts)
    fit = C.renumber_by_spend(C.fit_kmeans(buyers.scaled, [4], restarts=10, seed=42)[4])
    return C.fit_frame(spark, fit)


def pca_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers on the first two principal axes."""
    buyers = G.prepare_buyers(_star(spark, source_dir).facts)
    return project(buyers.scaled, fit_axes(buyers.scaled)).select("customer_id", "pca_1", "pca_2")


def pca_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two principal axes and the variance share of each."""
    buyers = G.prepare_buyers(_star(spark, source_dir).facts)
    return axes_frame(spark, fit_axes(buyers.scaled))


def pca_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variance share kept by the 2-D map."""
    buyers = G.prepare_buyers(_star(spark, source_dir).facts)
    kept = sum(fit_axes(buyers.scaled).ratios)
    return spark.createDataFrame([(float(kept),)], "variance_kept double")


def cluster_count_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost and variance explained of the best clustering for each k from 2 to 8."""
    buyers = G.prepare_buyers(_star(spark, source_dir).facts)
    ks = list(range(2, 9))
    fits = C.fit_kmeans(buyers.scaled, ks, restarts=10, seed=42)
    total = C.variance_explained(buyers.scaled, fits[2].centres).first()["total_ss"]
    rows = [
        (k, float(fits[k].cost), (1.0 - fits[k].cost / total) if total else None, int(fits[k].rounds))
        for k in ks
    ]
    return spark.createDataFrame(rows, "k int, cost double, variance_explained double, rounds int")


def refine_saved_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved centres refined on the current buyers until assignments settle."""
    buyers = G.prepare_buyers(_star(spark, source_dir).facts)
    run = C.refine_centres(buyers.scaled, _saved_centres(spark, source_dir))
    rows = [
        (int(cid), *map(float, run.centres[cid]), int(run.members.get(cid, 0)), int(run.rounds))
        for cid in sorted(run.centres)
    ]
    return spark.createDataFrame(
        rows, "cluster_id int, recency double, frequency double, monetary double, members bigint, iterations int"
    )


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, then run the segmentation job with a real K-Means fit; return scored buyers."""
    store = _loaded(spark, source_dir, "segment")
    return G.segment_customers(spark, store).buyers


def write_back_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, then update dim_customers in place (twice) with the saved model's personas and map."""
    store = _loaded(spark, source_dir, "write-back")
    model = _SavedModel(spark, source_dir, store)
    scored = model.scored().checkpoint()
    G.write_back(store, scored)
    return G.write_back(store, scored)


def score_with_saved_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the model bundle, read it back, and score every buyer from the bundle alone."""
    model = _SavedModel(spark, source_dir)
    path = run_folder(spark, "model")
    save_model(spark, model.bundle, path)
    bundle = load_model(spark, path)
    scaled = _standardize(model.buyers.rfm, bundle.moments())
    return C.label_customers(C.assign_clusters(scaled, bundle.centres), bundle.personas).select("customer_id", "cluster_id", "segment")


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per (earlier persona, new persona) pair, and how many of them bought."""
    model = _SavedModel(spark, source_dir, sales_by=[])
    previous = model.dim_customers.select("customer_id", F.col("segment").alias("previous_segment"))
    new = model.customers().select("customer_id", F.col("segment").alias("new_segment"))
    buyers = model.facts.select("customer_id").distinct().withColumn("bought", F.lit(1))
    return (
        previous.join(new, "customer_id")
        .join(buyers, "customer_id", "left")
        .groupBy("previous_segment", "new_segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.count("bought").alias("buyers"))
        .orderBy("previous_segment", "new_segment")
    )


# --------------------------------------------------------------------------- store operations

def add_pca_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, then add the map-coordinate columns to dim_customers (applied twice)."""
    store = _loaded(spark, source_dir, "evolve")
    columns = {c: T.DoubleType() for c in S.PCA_COLUMNS}
    store.add_missing_columns("dim_customers", columns)
    return store.add_missing_columns("dim_customers", columns)


def append_with_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the load's facts to an empty fact table, then try again; the repeat is rejected."""
    facts = _stored_facts(_star(spark, source_dir))
    store = StarStore(spark, run_folder(spark, "append"))
    store.create_star_schema()
    store.append("fact_sales", facts)
    try:
        store.append("fact_sales", facts)
    except RepeatedKeys:
        pass
    else:
        raise StoreError("a repeated batch was accepted")
    return store.read("fact_sales")


def resume_interrupted_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a load after its first write, start it again, and return the stored facts."""
    location = run_folder(spark, "resume")
    try:
        _load(spark, source_dir, location, stop_after="dim_customers")
    except LoadInterrupted:
        pass
    return _load(spark, source_dir, location).store.read("fact_sales")


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per stored table after a load, against a minimum of one."""
    store = _loaded(spark, source_dir, "counts")
    return Q.row_count_audit({t: store.read(t) for t in ("dim_customers", "dim_products", "fact_sales")})


# --------------------------------------------------------------------------- reports

def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and its share of all revenue."""
    star = _star(spark, source_dir)
    return R.category_revenue_share(star.facts, star.products)


def segment_spending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending by persona."""
    model = _SavedModel(spark, source_dir, sales_by=[])
    return R.segment_spending(model.customers(), model.facts)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, revenue and units per month."""
    return R.monthly_active_customers(_star(spark, source_dir).facts)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-spending customers."""
    model = _SavedModel(spark, source_dir, sales_by=[])
    return R.top_customers(model.customers(), model.facts)


def join_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per join month and persona."""
    return R.join_cohorts(_SavedModel(spark, source_dir).customers())


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue of every product."""
    star = _star(spark, source_dir)
    return R.product_performance(star.products, star.facts)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures with display labels."""
    star = _star(spark, source_dir)
    return R.kpi_summary(star.facts, star.customers)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and units with a month label."""
    return R.monthly_trend(_star(spark, source_dir).facts)


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change in revenue and active buyers."""
    return R.monthly_revenue_growth(_star(spark, source_dir).facts)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each join cohort that buys again within 30, 90 and 180 days."""
    star = _star(spark, source_dir)
    return R.repeat_purchase_rate(star.facts, star.customers)


def peak_and_latest_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak and latest month, labelled in millions."""
    return R.peak_and_latest_month(saved(R.monthly_trend(_star(spark, source_dir).facts)))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category, labelled in millions."""
    star = _star(spark, source_dir)
    return R.category_revenue(star.facts, star.products)


def segment_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with persona and map coordinates."""
    return R.segment_scatter(_SavedModel(spark, source_dir).customers(with_map=True))


def pareto_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue share of the top fifth of customers, by persona."""
    model = _SavedModel(spark, source_dir, sales_by=[])
    return R.pareto_share(model.customers(), model.facts)


def segment_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and buyers per persona and category."""
    model = _SavedModel(spark, source_dir, sales_by=["category"])
    return R.segment_category_mix(model.facts, model.labelled())


def monthly_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and buyers per persona."""
    model = _SavedModel(spark, source_dir, sales_by=["month"])
    return R.monthly_segment_revenue(model.facts, model.labelled())


def cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join-month cohorts against sales months."""
    star = _star(spark, source_dir)
    return R.cohort_activity(star.facts, star.customers)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three best-selling products per category."""
    star = _star(spark, source_dir)
    return R.top_products_per_category(star.facts, star.products)


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per buyer."""
    star = _star(spark, source_dir)
    return R.customer_lifetime_summary(star.facts, star.customers)


def repriced_revenue_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue touched by imputed prices and units, per category."""
    star = _star(spark, source_dir)
    return R.repriced_revenue_impact(star.sales, star.products)


# --------------------------------------------------------------------------- audits

def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values of every column of the raw feeds."""
    feeds = read_feeds(spark, source_dir)
    return Q.null_audit({
        "customer_feed": feeds.customers,
        "product_feed": feeds.products,
        "transaction_feed": feeds.transactions,
    })


def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys with more than one distinct record, and shared e-mail addresses."""
    feeds = read_feeds(spark, source_dir)
    return Q.key_audit(feeds.transactions, feeds.customers, feeds.products)


def orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales naming an unknown customer or product."""
    feeds = read_feeds(spark, source_dir)
    current = K.dedupe_transactions(feeds.transactions, with_versions=False)
    return Q.orphan_audit(current, feeds.customers, feeds.products)


def segment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, personas among them, and unlabelled buyers after write-back."""
    model = _SavedModel(spark, source_dir, sales_by=[])
    return Q.segment_coverage(model.customers(), model.facts)


def late_arrival_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late sale records arrive, per arrival month."""
    return Q.late_arrival_audit(read_feed(spark, source_dir, "transaction_feed"))


def date_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shapes of the raw sale-date text."""
    return Q.date_format_audit(read_feed(spark, source_dir, "transaction_feed"))


# --------------------------------------------------------------------------- exports

def export_csv_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three star-schema tables (after write-back) as CSV; report rows and columns."""
    model = _SavedModel(spark, source_dir, with_facts=True)
    tables = {
        "dim_customers": model.customers(with_map=True),
        "dim_products": model.dim_products,
        "fact_sales": model.facts,
    }
    return E.export_csv_extracts(spark, tables, run_folder(spark, "extracts"))


def export_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, write back the saved model's personas, then write the dashboard and extracts."""
    store = _loaded(spark, source_dir, "dashboard")
    model = _SavedModel(spark, source_dir, store)
    G.write_back(store, model.scored())
    return E.export_dashboard(spark, store, run_folder(spark, "dashboard"))


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, segment with a real fit, and export, as one scheduled job."""
    return E.run_full_refresh(
        spark, source_dir, run_folder(spark, "refresh"), run_folder(spark, "refresh-out")
    )


# --------------------------------------------------------------------------- approximations

def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated buyers per month."""
    return A.approx_monthly_active_customers(_star(spark, source_dir).facts)


def approx_median_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median units per current sale."""
    current = K.dedupe_transactions(read_feed(spark, source_dir, "transaction_feed"), with_versions=False)
    return A.approx_median_units(current)


def approx_spend_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate decile boundaries of spend per buyer."""
    return A.approx_spend_deciles(_rfm(_star(spark, source_dir).facts))


def approx_pareto_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate revenue share of the top fifth of customers."""
    star = _star(spark, source_dir)
    return A.approx_top_share(R.customer_spend(star.customers, star.facts))


def approx_product_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return A.approx_product_buyers(_star(spark, source_dir).facts)


# --------------------------------------------------------------------------- incremental and streaming

INCREMENT_CUTOFF = "2025-01-01 00:00:00"


def upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the customer feed in three arrival-ordered batches, the middle one twice."""
    from salesmart.plans.incremental import upsert_customers as upsert

    feed = read_feed(spark, source_dir, "customer_feed")
    store = StarStore(spark, run_folder(spark, "upsert"))
    first, second = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    batches = [
        feed.where(F.col("updated_at") < first),
        feed.where((F.col("updated_at") >= first) & (F.col("updated_at") < second)),
        feed.where(F.col("updated_at") >= second),
    ]
    for batch in batches + [batches[1]]:
        upsert(store, batch)
    return store.read("dim_customers")


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feeds up to the cutoff, then bring the store up to date with the later rows."""
    from salesmart.plans.incremental import incremental_load as load

    store = StarStore(spark, run_folder(spark, "incremental"))
    load(spark, source_dir, store, until=dt.datetime.fromisoformat(INCREMENT_CUTOFF))
    return load(spark, source_dir, store)


def reload_segmented_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and segment what arrived up to the cutoff, then load everything into the same store."""
    feeds = read_feeds(spark, source_dir)
    cutoff = F.lit(INCREMENT_CUTOFF).cast("timestamp_ntz")
    store = StarStore(spark, run_folder(spark, "reload"))
    load_feeds(store, feeds.transactions.where(F.col("ingested_at") <= cutoff), feeds.customers.where(F.col("updated_at") <= cutoff), feeds.products)
    G.write_back(store, _SavedModel(spark, source_dir, store).scored().checkpoint())
    load_feeds(store, feeds.transactions, feeds.customers, feeds.products)
    return store.read("dim_customers").select("customer_id", "customer_name", "email", "segment", "joined_date", *S.PCA_COLUMNS)


def _transaction_stream(spark: SparkSession, source_dir: str, output: str):
    from salesmart.streaming.jobs import TransactionStream

    store = StarStore(spark, run_folder(spark, f"stream-{output}"))
    stream = TransactionStream(spark, source_dir, store, outputs=(output,))
    stream.run(run_folder(spark, f"stream-{output}-progress"))
    return store


def stream_load_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the transaction feed into the fact table; return the facts after the stream."""
    return _transaction_stream(spark, source_dir, "facts").read("fact_sales")


def stream_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep monthly revenue current while sales stream in; return the final months."""
    return _transaction_stream(spark, source_dir, "monthly_revenue").read("monthly_revenue")


def stream_rfm_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep buyers' RFM scores current while sales stream in; return the final scores."""
    return _transaction_stream(spark, source_dir, "rfm").read("rfm_state")


def stream_quarantine_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rejected sales by reason while the feed streams in; return the final counts."""
    return _transaction_stream(spark, source_dir, "quarantine_counts").read("quarantine_counts")


def stream_customer_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the customer feed as a stream to the stored dimension; return the final dimension."""
    from salesmart.streaming.jobs import CustomerStream

    store = StarStore(spark, run_folder(spark, "customer-stream"))
    CustomerStream(spark, source_dir, store).run(run_folder(spark, "customer-stream-progress"))
    return store.read("dim_customers")


# --------------------------------------------------------------------------- buyers' behaviour and revisions

def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's revenue moved after the month closed."""
    return restatement.revenue_restatement(restatement.sale_versions(read_feed(spark, source_dir, "transaction_feed"), _star(spark, source_dir)))


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought by the same customers."""
    return behaviour.product_affinity(_star(spark, source_dir).facts)


def persona_transition_matrix(spark: SparkSession, source_dir: str, earlier: dt.date = dt.date(2025, 6, 30), later: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Store buyers' personas of two dates and count who moved from which persona to which."""
    facts, centres = _stored_facts(_star(spark, source_dir)), _saved_centres(spark, source_dir)
    path = run_folder(spark, "personas")
    for day in sorted({earlier, later}):
        store_personas(facts, day, centres, path)
    return persona_transitions(spark, path, earlier, later)


def predict_returning_buyers(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 10, 2)) -> DataFrame:
    """Each buyer's chance to buy again within 90 days, by a model that is trained, saved and read back."""
    facts, path = _stored_facts(_star(spark, source_dir)), run_folder(spark, "return-model")
    returning_buyers.train_return_model(facts, as_of, path)
    return returning_buyers.predict_returning_buyers(facts, as_of, path)


def time_to_second_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of new buyers back after so many days."""
    return behaviour.time_to_second_purchase(_star(spark, source_dir).facts)


def revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with unusually high or low revenue."""
    return behaviour.revenue_anomalies(_star(spark, source_dir).facts)


PERIODS = [
    (dt.date(2025, 7, 4), dt.date(2025, 7, 4)), (dt.date(2024, 11, 15), dt.date(2025, 1, 14)), (dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
    (dt.date(2023, 1, 1), dt.date(2025, 12, 31)), (dt.date(2022, 1, 1), dt.date(2022, 1, 31)),
]


def buyers_in_any_period(spark: SparkSession, source_dir: str, periods: list[tuple[dt.date, dt.date]] = PERIODS) -> DataFrame:
    """Store a sketch of buyers per day, then answer every period from the stored sketches."""
    path = run_folder(spark, "daily-buyers")
    behaviour.daily_buyer_sketches(_star(spark, source_dir).facts).write.parquet(path)
    return behaviour.buyers_in_periods(spark.read.parquet(path), periods)


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customers with nearly the same name and address, for review and merging."""
    return duplicates.duplicate_customers(read_feed(spark, source_dir, "customer_feed"))


def next_category_sequences(spark: SparkSession, source_dir: str, min_percentage: float = 25) -> DataFrame:
    """Which category buyers turn to after one or two others."""
    star = _star(spark, source_dir)
    purchases = star.facts.join(star.dim_products, "product_id").select("customer_id", "category", "sale_date")
    return sequences.next_category_sequences(purchases, min_percentage)


def product_recommendations(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 10, 2)) -> DataFrame:
    """Ten products for every buyer that they haven't bought yet."""
    return recommendations.recommend_products(saved(_star(spark, source_dir).facts.select("customer_id", "product_id", "sale_date")), as_of)
