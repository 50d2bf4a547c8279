"""Saving and reading segmentation model bundles as one-row Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import FEATURES

BUNDLE_SCHEMA = (
    "features array<string>, means array<double>, deviations array<double>, "
    "cluster_ids array<int>, centres array<array<double>>, "
    "axes array<array<double>>, explained array<double>, personas map<int,string>"
)


@dataclass(frozen=True)
class ModelBundle:
    """Everything needed to score a buyer: scaling, centres, map axes and persona names."""

    means: dict[str, float]
    deviations: dict[str, float]
    centres: dict[int, tuple[float, ...]]
    axes: tuple[tuple[float, ...], ...]
    explained: tuple[float, ...]
    personas: dict[int, str]
    features: tuple[str, ...] = tuple(FEATURES)

    def moments(self) -> dict[str, float]:
        """Means and deviations keyed as ``<feature>_mean`` and ``<feature>_std``."""
        out = {}
        for f in self.features:
            out[f"{f}_mean"] = self.means[f]
            out[f"{f}_std"] = self.deviations[f]
        return out


def model_frame(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    """The bundle as a table of one row."""
    ids = sorted(bundle.centres)
    row = (
        list(bundle.features),
        [float(bundle.means[f]) for f in bundle.features],
        [float(bundle.deviations[f]) for f in bundle.features],
        ids,
        [list(map(float, bundle.centres[i])) for i in ids],
        [list(map(float, a)) for a in bundle.axes],
        [float(r) for r in bundle.explained],
        {int(k): v for k, v in bundle.personas.items()},
    )
    return spark.createDataFrame([row], BUNDLE_SCHEMA).coalesce(1)


def save_model(spark: SparkSession, bundle: ModelBundle, path: str) -> None:
    """Write the bundle as a one-row Parquet table at ``path``, which must not exist yet."""
    model_frame(spark, bundle).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ModelBundle:
    """Read a bundle written by :func:`save_model`, or from a store's snapshot folder."""
    rows = spark.read.parquet(path).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"{path} does not hold exactly one model bundle")
    row = rows[0]
    features = tuple(row["features"])
    return ModelBundle(
        means=dict(zip(features, row["means"])),
        deviations=dict(zip(features, row["deviations"])),
        centres={int(i): tuple(c) for i, c in zip(row["cluster_ids"], row["centres"])},
        axes=tuple(tuple(a) for a in row["axes"]),
        explained=tuple(row["explained"]),
        personas={int(k): v for k, v in row["personas"].items()},
        features=features,
    )
