"""Segments of delivery customers who order alike, found by clustering.

Customers are described by how often and how much they order, how often they change a roll, at
what time of day, and how far away they are. The number of segments isn't given: each is tried, and
the one that separates customers best (by the silhouette, from -1 to 1) is taken.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.plans.delivery import changed_flag, customer_distance
from tiffin.session import shared_dir

MOST_SEGMENTS = 8
FEATURES = ["log_orders", "log_size", "changed_share", "hour_x", "hour_y", "log_distance"]


def ordering_habits(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per customer: ``customer_id, orders, units_per_order, changed_share, usual_hour, avg_distance_km``.

    ``usual_hour`` is the mean on a clock's face, so 23:00 and 01:00 meet at midnight; it is null for a
    customer whose orders have no time, as is the distance of one whose deliveries have none.
    """
    angle = (F.hour("ordered_at") + F.minute("ordered_at") / 60) * (math.pi / 12)
    orders = order_lines.where("customer_id IS NOT NULL").groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(changed_flag()).alias("changed"), F.min(angle).alias("angle"))
    habits = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("units").alias("units_per_order"),
        (F.sum("changed") / F.sum("units")).alias("changed_share"),
        F.pmod(F.atan2(F.avg(F.sin("angle")), F.avg(F.cos("angle"))) * (12 / math.pi), F.lit(24.0)).alias("usual_hour"))
    distances = customer_distance(order_lines, deliveries).select("customer_id", F.col("avg_distance_km").cast("double"))
    return habits.join(distances, "customer_id", "left")


def cluster(habits: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """``habits`` with ``segment``, and the silhouette of each number of segments that was tried.

    Segment 1 has the most customers. Unknown hours and distances count as the average. Rows are put
    in order first, so the same customers get the same segments again. Habits are worked out once
    and stored, as every pass over the customers reads them.
    """
    parts = int(habits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(habits.sparkSession)  # sets the folder for checkpoints
    stored = habits.repartition(parts, "customer_id").sortWithinPartitions("customer_id").checkpoint()
    usual = stored.agg(F.avg("avg_distance_km")).first()[0] or 0.0
    angle = F.col("usual_hour") * (math.pi / 12)
    rows = stored.withColumns({
        "log_orders": F.log("orders"), "log_size": F.log("units_per_order"),
        "hour_x": F.coalesce(F.sin(angle), F.lit(0.0)), "hour_y": F.coalesce(F.cos(angle), F.lit(0.0)),
        "log_distance": F.log1p(F.greatest(F.coalesce("avg_distance_km", F.lit(usual)), F.lit(0.0)))})
    different = rows.select(*FEATURES).distinct().limit(MOST_SEGMENTS + 1).count()
    if different < 3:
        return rows.select(*habits.columns, F.lit(1).alias("segment")), {}
    scale = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                             StandardScaler(inputCol="raw", outputCol="features", withMean=True)])
    scaled = scale.fit(rows).transform(rows)
    found = {k: KMeans(k=k, seed=1, predictionCol="cluster").fit(scaled) for k in range(2, min(MOST_SEGMENTS, different - 1) + 1)}
    judge = ClusteringEvaluator(predictionCol="cluster")
    scores = {k: judge.evaluate(model.transform(scaled)) for k, model in found.items()}
    model = found[max(scores, key=scores.get)]
    sizes = model.summary.clusterSizes
    order = sorted(range(len(sizes)), key=lambda at: -sizes[at])
    number = F.array(*[F.lit(order.index(at) + 1) for at in range(len(sizes))])
    return model.transform(scaled).select(*habits.columns, number[F.col("cluster")].alias("segment")), scores


def customer_segments(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every ordering customer with their habits and ``segment``, numbered from the largest."""
    return cluster(ordering_habits(order_lines, deliveries))[0]
