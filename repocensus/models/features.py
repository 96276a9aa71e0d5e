"""Build a sparse feature vector for each repository from the file extensions in its listings."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.functions.entries import extension

# Extensions are hashed into this many buckets, regardless of their cardinality.
NUM_HASHED_FEATURES = 1 << 18
# An additional feature for the total size of the repository.
_ALL = "all"


def count_repo_extensions(lines: DataFrame, condition: Column) -> DataFrame:
    """Count the ``entries`` matching ``condition`` per ``repo_id, extension``.

    Zero counts are kept, so no repository is dropped.
    """
    grouped = lines.groupBy("repo_id", extension(F.col("line")).alias("extension"))
    return grouped.agg(F.count_if(condition).alias("entries"))


def build_vectorizer(extension_counts: DataFrame) -> CountVectorizerModel:
    """Build a vectorizer over observed features only, as the others could never get a weight."""
    observed_features = (
        extension_counts.filter(F.col("entries") > 0)
        .select(_hash_extension())
        .distinct()
    )
    vocabulary = [_ALL, *sorted(feature for (feature,) in observed_features.collect())]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features"
    )


def vectorize(
    extension_counts: DataFrame, vectorizer: CountVectorizerModel
) -> DataFrame:
    """Return ``repo_id, features``, where each feature value is the bit length of a count.

    This log scaling keeps a large folder of vendored files from dominating the other features.
    """

    def repeat_by_bit_length(term: Column, count: Column) -> Column:
        return F.array_repeat(
            term, F.when(count > 0, F.length(F.bin(count))).otherwise(0)
        )

    entries = F.col("entries")
    extension_terms = F.flatten(
        F.collect_list(repeat_by_bit_length(F.col("term"), entries))
    )
    repo_terms = (
        extension_counts.groupBy("repo_id", _hash_extension().alias("term"))
        .agg(F.sum(entries).alias("entries"))
        .groupBy("repo_id")
        .agg(
            F.concat(
                extension_terms, repeat_by_bit_length(F.lit(_ALL), F.sum(entries))
            ).alias("terms")
        )
    )
    return vectorizer.transform(repo_terms).select("repo_id", "features")


def _hash_extension() -> Column:
    return F.pmod(F.xxhash64("extension"), F.lit(NUM_HASHED_FEATURES)).cast("string")
