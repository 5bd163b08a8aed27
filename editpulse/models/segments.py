"""Segment mappers by the types of map features they edit."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.storage.scratch import materialize

SHARES = {
    "new_share": "new_features",
    "building_share": "buildings",
    "highway_share": "highways",
    "amenity_share": "amenities",
}


def build_mapper_profiles(edits: DataFrame) -> DataFrame:
    """Compute each mapper's map feature shares by type, dropping mappers with no features."""
    shares = (
        F.try_divide(F.sum(count_col), F.sum("all_feats")).alias(name)
        for name, count_col in SHARES.items()
    )
    return edits.groupBy("uid").agg(*shares).dropna()


def segment(edits: DataFrame, num_segments: int) -> DataFrame:
    """Assign each profile a k-means ``segment``, numbered by descending share of new features."""
    profiles = materialize(build_mapper_profiles(edits))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(1))
    vectors = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
        profiles
    )
    # The default solver fails if there are fewer distinct profiles than segments.
    model = KMeans(k=num_segments, seed=1, tol=0.005, solver="row").fit(vectors)

    centres = [tuple(centre) for centre in model.clusterCenters()]
    segment_ids = [
        sorted(centres, reverse=True).index(centre) + 1 for centre in centres
    ]
    segment_id = F.get(F.lit(segment_ids), "prediction")
    return model.transform(vectors).select(
        *profiles.columns, segment_id.alias("segment")
    )
