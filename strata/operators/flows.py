"""Importance of places in the flow of trips between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a place's score that it passes on to where its trips go.
PASSED_ON = 0.85


def flow_rank(trips: DataFrame, origin: str, target: str, error: float = 1e-6) -> DataFrame:
    """``zone``, ``trips_in``, ``trips_out`` and ``score`` of every origin and target; scores add up to 1.

    Each place passes its score on along its trips, in equal shares; what
    reaches a place without departures is spread over all. Rounds go on until
    no score can be off by more than ``error`` of itself. The trips are
    counted once; the rounds read one row per pair of places.
    """
    flows = trips.groupBy(F.col(origin).alias("_from"), F.col(target).alias("zone")).agg(F.count("*").alias("_trips")).checkpoint()
    ends = flows.select(F.explode(F.array(F.struct(F.col("_from").alias("zone"), F.lit(0).alias("_in"), F.col("_trips").alias("_out")),
                                          F.struct("zone", F.col("_trips").alias("_in"), F.lit(0).alias("_out")))).alias("_e")).select("_e.*")
    zones = ends.groupBy("zone").agg(F.sum("_in").alias("trips_in"), F.sum("_out").alias("trips_out")).checkpoint()
    count = zones.count()
    if not count:
        return zones.withColumn("score", F.lit(0.0))
    out = zones.select(F.col("zone").alias("_from"), "trips_out")
    shares = flows.join(out, "_from").select("_from", "zone", (F.col("_trips") / F.col("trips_out")).alias("_share")).checkpoint()
    scores = zones.withColumn("score", F.lit(1.0 / count))
    ended = F.sum(F.when(F.col("trips_out") == 0, F.col("score")).otherwise(0.0))
    lost = scores.agg(ended).first()[0]
    while True:
        received = (shares.join(scores.select(F.col("zone").alias("_from"), "score"), "_from")
                    .groupBy("zone").agg(F.sum(F.col("score") * F.col("_share")).alias("_received")))
        score = (1 - PASSED_ON) / count + PASSED_ON * (F.coalesce("_received", F.lit(0.0)) + lost / count)
        scores = (scores.withColumnRenamed("score", "_before").join(received, "zone", "left").withColumn("score", score)
                  .select(*zones.columns, "score", F.abs(F.col("score") - F.col("_before")).alias("_change")).checkpoint())
        change, lost = scores.agg(F.sum("_change"), ended).first()
        scores = scores.drop("_change")
        # The changes still to come shrink by PASSED_ON a round, and no score is below the share that all get.
        if change * PASSED_ON / (1 - PASSED_ON) <= error * (1 - PASSED_ON) / count:
            return scores
