"""The segmentation job: RFM scores, K-Means personas and a 2-D map, written back to the store.

Buyers' features are computed once and checkpointed to the cluster's checkpoint folder (which
cuts the lineage back to the feeds), their z-scores are persisted for the fitting rounds, and
everything the model needs (moments, centres, axes, personas) is a handful of numbers.  All
checks run before the first write, so a failing run writes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schema as S
from salesmart.operators import clustering as C
from salesmart.operators.features import buyer_sales, feature_moments, rfm_of_buyers, standardize
from salesmart.operators.projection import Axes, fit_axes, project
from salesmart.operators.quality import segment_coverage
from salesmart.session import saved
from salesmart.sources.models import ModelBundle, model_frame
from salesmart.sources.store import StarStore, StoreError

MODEL_TABLE = "segmentation_model"


class SegmentationError(RuntimeError):
    """The buyers cannot be segmented (too few, or personas would collide)."""


@dataclass
class Buyers:
    """Buyers' features and z-scores, materialised for repeated passes."""

    rfm: DataFrame
    moments: dict[str, float]
    scaled: DataFrame

    def release(self) -> None:
        self.scaled.unpersist()


def prepare_buyers(facts: DataFrame, moments: dict[str, float] | None = None, as_of: dt.date | str | None = None) -> Buyers:
    """Checkpoint the buyers' sales (up to a past day, if given) and persist their z-scores.

    The facts, often a plan over the whole feed, are read once.
    """
    rfm = rfm_of_buyers(saved(buyer_sales(facts, as_of)), as_of)
    if moments is None:
        row = feature_moments(rfm).first()
        moments = {k: (0.0 if v is None else float(v)) for k, v in row.asDict().items()}
    scaled = standardize(rfm, moments).persist(StorageLevel.MEMORY_AND_DISK)
    return Buyers(rfm, moments, scaled)


def model_from_centres(buyers: Buyers, centres: dict[int, C.Centre]) -> ModelBundle:
    """A bundle around given centres: personas from the clusters they induce, and map axes."""
    assigned = C.assign_clusters(buyers.scaled, centres)
    try:
        personas = C.persona_map_from_profile(C.cluster_profile(assigned))
    except C.PersonaError as err:
        raise SegmentationError(str(err)) from err
    axes = fit_axes(buyers.scaled)
    return bundle_of(buyers.moments, centres, axes, personas)


def bundle_of(moments: dict[str, float], centres, axes: Axes, personas) -> ModelBundle:
    return ModelBundle(
        means={f: moments[f"{f}_mean"] for f in S.FEATURES},
        deviations={f: moments[f"{f}_std"] for f in S.FEATURES},
        centres=dict(centres),
        axes=axes.vectors,
        explained=axes.ratios,
        personas=dict(personas),
    )


def score(scaled: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Every buyer with cluster, persona and map coordinates under a bundle."""
    labelled = C.label_customers(C.assign_clusters(scaled, bundle.centres), bundle.personas)
    return project(labelled, Axes(bundle.axes, bundle.explained))


def fit_model(buyers: Buyers, k: int = 4, restarts: int = 10, seed: int = 42) -> tuple[ModelBundle, C.Fit]:
    """Best-of-``restarts`` K-Means, personas and axes for the buyers."""
    count = buyers.scaled.count()
    if count < k:
        raise SegmentationError(f"{count} buyers cannot form {k} clusters")
    fit = C.renumber_by_spend(C.fit_kmeans(buyers.scaled, [k], restarts, seed)[k])
    return model_from_centres(buyers, fit.centres), fit


def write_back(store: StarStore, scored: DataFrame) -> DataFrame:
    """Keyed update of segment, pca_1 and pca_2 in dim_customers for the scored buyers.

    Other customers keep their values and nobody is added: a left join from the stored table,
    committed as a new snapshot.  Returns the updated table.
    """
    current = store.add_missing_columns("dim_customers", {c: T.DoubleType() for c in S.PCA_COLUMNS})
    updates = scored.select(
        "customer_id",
        F.col("segment").alias("_segment"),
        F.col("pca_1").alias("_pca_1"),
        F.col("pca_2").alias("_pca_2"),
        F.lit(True).alias("_matched"),
    )
    joined = current.join(updates, "customer_id", "left")
    matched = F.col("_matched").isNotNull()
    columns = []
    for name in current.columns:
        if name in ("segment", "pca_1", "pca_2"):
            columns.append(F.when(matched, F.col(f"_{name}")).otherwise(F.col(name)).alias(name))
        else:
            columns.append(F.col(name))
    store.overwrite("dim_customers", joined.select(*columns))
    return store.read("dim_customers")


@dataclass
class SegmentResult:
    buyers: DataFrame
    bundle: ModelBundle
    fit: C.Fit
    customers: DataFrame


def segment_customers(
    spark: SparkSession,
    store: StarStore,
    k: int = 4,
    restarts: int = 10,
    seed: int = 42,
) -> SegmentResult:
    """Score, cluster, name, project, save the model and write back.

    Fails, writing nothing, with fewer than ``k`` buyers or when personas would collide.
    """
    if not store.store_exists():
        raise StoreError(f"no store at {store.location}; run the load first")
    facts = store.read("fact_sales", ["customer_id", "total_price", "sale_date"])
    if facts.limit(1).count() == 0:
        raise StoreError("fact_sales is empty")
    buyers = prepare_buyers(facts)
    bundle, fit = fit_model(buyers, k, restarts, seed)
    scored = score(buyers.scaled, bundle).select(
        "customer_id", "cluster_id", "segment", "recency", "frequency", "monetary", "pca_1", "pca_2"
    ).checkpoint()
    buyers.release()
    # First the model: stopped in between, the store has the old personas and a model to apply.
    store.overwrite(MODEL_TABLE, model_frame(spark, bundle))
    customers = write_back(store, scored)
    coverage = segment_coverage(customers, store.read("fact_sales", ["customer_id"])).first()
    if coverage["unlabelled"] or coverage["personas"] != len(bundle.personas):
        raise SegmentationError(f"write-back left buyers unlabelled: {coverage.asDict()}")
    return SegmentResult(scored, bundle, fit, customers)
