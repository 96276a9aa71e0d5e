"""Resolve each file's licence from its own notice, falling back to the nearest licence file."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.skew import spread_join
from repocensus.functions.entries import any_of
from repocensus.llm.columns import evaluate_once, wrap_in_struct
from repocensus.llm.license_matching import LicenseIndex
from repocensus.llm.license_templates import TEMPLATES
from repocensus.scratch import staged

UNRECOGNISED_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:\A|/)(?:(?:un)?licen[sc]e|copying)"
    r"(?:[-_][^/.]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?\z"
)


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """Detect licences from ``repo, path, text`` rows, replacing ``text`` with the columns below.

    ``license``
        an SPDX identifier, or null. Licence files in the same folder are combined with ``AND``. One
        that matches no template yields ``UNRECOGNISED_LICENSE`` and still overrides those in
        ancestor folders.
    ``origin``
        ``license_file``, ``notice`` for a match anywhere in the file's own text, or ``inherited``
    ``score``
        the cosine similarity to the template; the minimum when inherited from several files
    ``license_folder``
        the folder the licence was inherited from; an empty string for the root

    Paths are relative to the repository and use ``/``. A null ``repo`` is treated as a regular
    value. A row with a null path inherits no licence, and a null or empty text declares none. Each
    input row, including duplicates, produces one output row. Other columns are preserved unless
    their names collide with the added ones.

    Texts are read once and never shuffled. Ancestors are enumerated per folder, not per file.
    """
    index = LicenseIndex(templates, min_score)
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    has_keyword = evaluate_once(
        F.lower("text"),
        lambda text: any_of(text.contains(keyword) for keyword in index.cues),
    )
    wrapped = wrap_in_struct(
        files,
        without=["text", "license", "origin", "score", "license_folder"],
        folder=_folder_key(F.col("repo"), _parent_segments(F.split("path", "/"))),
        is_license_file=is_license_file,
        candidate=F.when(is_license_file | has_keyword, F.col("text")),
    )
    declared = staged(_with_declared_licenses(wrapped, index))
    inherited = staged(_find_nearest_licenses(declared))

    has_declared_license = F.col("stated").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_declared_license, "notice")
        .when(F.col("above").isNotNull(), "inherited")
    )
    return spread_join(declared, inherited, ["folder"], "left").select(
        "row.*",
        F.coalesce("stated", "above.license").alias("license"),
        origin.alias("origin"),
        F.when(has_declared_license, F.col("score"))
        .otherwise(F.col("above.score"))
        .alias("score"),
        F.when(~has_declared_license, F.array_join("above.names", "/")).alias(
            "license_folder"
        ),
    )


def _parent_segments(segments: Column) -> Column:
    return F.array_remove(
        F.array_remove(F.slice(segments, 1, F.array_size(segments) - 1), ""), "."
    )


def _folder_key(repo: Column, segments: Column) -> Column:
    return F.struct(repo.alias("repo"), segments.alias("names"))


def _with_declared_licenses(df: DataFrame, index: LicenseIndex) -> DataFrame:
    """Replace the ``candidate`` text with its declared licence (``stated``) and match ``score``."""

    def identify_licenses(batches):
        for batch in batches:
            spdx_ids, scores = [], []
            for text, is_license_file in zip(
                batch["candidate"], batch["is_license_file"].to_pylist()
            ):
                spdx_id, score = None, None
                if text.is_valid:
                    spdx_id, score = index.identify(
                        text.as_py(), is_license_file=is_license_file
                    )
                spdx_ids.append(
                    spdx_id or (UNRECOGNISED_LICENSE if is_license_file else None)
                )
                scores.append(score)
            yield (
                batch.drop_columns("candidate")
                .append_column("stated", pa.array(spdx_ids, pa.string()))
                .append_column("score", pa.array(scores, pa.float64()))
            )

    schema = df.drop("candidate").schema.add("stated", "string").add("score", "double")
    return df.mapInArrow(identify_licenses, schema)


def _find_nearest_licenses(declared: DataFrame) -> DataFrame:
    """Return ``folder, above``: the licence from the nearest enclosing folder with licence files."""
    folder_licenses = (
        declared.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("stated")), " AND ").alias(
                "license"
            ),
            F.min("score").alias("score"),
        )
    )
    segments = F.col("folder.names")
    ancestors = (
        staged(declared.select("folder").filter(segments.isNotNull()).distinct())
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .withColumn(
            "ancestor",
            _folder_key(F.col("folder.repo"), F.slice(segments, 1, F.col("depth"))),
        )
    )
    nearest = F.max(F.struct("depth", "ancestor.names", "license", "score")).alias(
        "above"
    )
    return (
        spread_join(ancestors, staged(folder_licenses), ["ancestor"])
        .groupBy("folder")
        .agg(nearest)
    )
