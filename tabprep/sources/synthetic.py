"""Generator for synthetic labelled classification datasets of any size.

Each class is a pair of Gaussian clusters centred on hypercube vertices (Guyon, "Design of experiments of the NIPS
2003 variable selection benchmark"). Per-row random values are hashed from the seed and row number, so the output is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession

from tabprep.config import GeneratorSettings, feature_names
from tabprep.functions.sql import array, double, alias_exprs, once, total

CLUSTERS_PER_CLASS = 2

_TASK_ROWS = 500_000


def generate_classification_data(
    spark: SparkSession, settings: GeneratorSettings = GeneratorSettings()
) -> DataFrame:
    """Generate ``row_no``, the informative, redundant and noise features, and ``target``, in that column order."""
    generator = random.Random(settings.random_state)
    seed = f"{int(settings.random_state)}L"
    feature_columns = feature_names(settings.n_features)
    informative = feature_columns[: settings.n_informative]
    redundant = feature_columns[
        settings.n_informative : settings.n_informative + settings.n_redundant
    ]
    centroids = _sample_hypercube_vertices(
        generator, settings.n_classes * CLUSTERS_PER_CLASS, settings.n_informative
    )

    # Balance the classes: each block of n_classes rows contains every class once, starting at a random offset.
    class_offset = f"pmod(xxhash64({seed}, row_no div {settings.n_classes}, -1), {settings.n_classes})"
    label_exprs = alias_exprs(
        draw=f"xxhash64({seed}, row_no)",
        target=f"(row_no + {class_offset}) % {settings.n_classes}",
    )
    cluster_expr = (
        f"int(target * {CLUSTERS_PER_CLASS} + pmod(draw, {CLUSTERS_PER_CLASS}))"
    )

    # Box-Muller transform: each random (radius, angle) pair yields two independent standard normal values.
    polar_exprs, feature_exprs = {}, {}
    for index, name in enumerate(
        name for name in feature_columns if name not in redundant
    ):
        radius = f"radius_{index // 2}"
        angle = f"angle_{index // 2}"
        polar_exprs.setdefault(radius, f"sqrt(-2D * ln({_uniform('draw', index)}))")
        polar_exprs.setdefault(
            angle, f"{double(2 * math.pi)} * {_uniform('draw', index + 1)}"
        )
        feature_exprs[name] = f"{radius} * {'sin' if index % 2 else 'cos'}({angle})"
    for name, cluster_means in zip(informative, zip(*centroids)):
        feature_exprs[name] = (
            f"{array(map(double, cluster_means))}[cluster] + {feature_exprs[name]}"
        )
    redundant_exprs = {
        name: total(
            f"{double(generator.uniform(-1, 1))} * {feature}" for feature in informative
        )
        for name in redundant
    }

    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(settings.n_samples / _TASK_ROWS),
    )
    return (
        spark.range(settings.n_samples, numPartitions=n_partitions)
        .selectExpr("id AS row_no")
        .select("*", *label_exprs)
        .selectExpr("*", once(cluster=cluster_expr, **polar_exprs))
        .selectExpr("*", once(**feature_exprs))
        .selectExpr("row_no", *feature_exprs, once(**redundant_exprs, target="target"))
        .select("row_no", *feature_columns, "target")
    )


def _sample_hypercube_vertices(
    generator: random.Random, count: int, dimensions: int
) -> list[tuple[int, ...]]:
    vertices: dict[tuple[int, ...], None] = {}
    while len(vertices) < count:
        vertices[tuple(generator.choice((-1, 1)) for _ in range(dimensions))] = None
    return list(vertices)


def _uniform(draw: str, index: int) -> str:
    """Return a SQL expression for a uniform pseudorandom value in the open interval (0, 1)."""
    return f"(shiftrightunsigned(xxhash64({draw}, {index}), 12) + 0.5D) * {double(2.0**-52)}"
