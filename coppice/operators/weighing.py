"""Score an application's profile type and source matches, and assign a handling track."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, lit, when

from coppice.settings import SettingsError


@dataclass(frozen=True)
class ScoringConfig:
    """Points per scoring factor and score thresholds per handling track.

    A track estimates the effort needed to process an application; it is not a decision.

    Attributes:
        points: Points added to the score, keyed by profile type or by the name of a source that
            reported the applicant. Unlisted types and sources score zero.
        tracks: Minimum score for each track, or None for the lowest track.
    """

    points: Mapping[str, int]
    tracks: Mapping[str, int | None]

    def __post_init__(self) -> None:
        if len(set(self.tracks.values())) < len(self.tracks):
            raise SettingsError(
                f"two tracks begin at the same score: {dict(self.tracks)}"
            )


def score_matches(matches: DataFrame, config: ScoringConfig) -> DataFrame:
    """Add point subtotals, ``score`` and ``track`` based on ``profile_type`` and ``sources``."""

    def lookup_points(factor: Column) -> Column:
        branches = (
            when(factor == name, points) for name, points in config.points.items()
        )
        return coalesce(*branches, lit(0)).cast("bigint")

    zero = lit(0).cast("bigint")
    source_points = aggregate(
        "sources", zero, lambda acc, name: acc + lookup_points(name)
    )
    tracks = {min_score: name for name, min_score in config.tracks.items()}
    default_track = lit(tracks.pop(None, None)).cast("string")
    track_branches = (
        when(col("score") >= cutoff, tracks[cutoff]) for cutoff in sorted(tracks)[::-1]
    )
    return (
        matches.withColumn("profile_points", lookup_points(col("profile_type")))
        .withColumn("source_points", source_points)
        .withColumn("score", col("profile_points") + col("source_points"))
        .withColumn("track", coalesce(*track_branches, default_track))
    )
