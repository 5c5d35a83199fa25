"""Jobs that assign profiles and handling tracks to incoming applications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, least, row_number, sha2, size, when

from coppice.defaults import FEATURES, DEFAULT_PROFILE_SETTINGS
from coppice.functions.times import moment
from coppice.operators.frames import materialize
from coppice.operators.matching import RuleBook
from coppice.operators.pruning import with_fates
from coppice.operators.releases import get_latest_release_time, get_release_profiles
from coppice.operators.running import with_row_index
from coppice.operators.standing import CurrentAssignments
from coppice.operators.tree import grow_tree
from coppice.operators.weighing import score_matches
from coppice.plans.inputs import (
    load_active_rules,
    assign_arrivals_at_submission,
    deduplicate_with_path,
    deduplicate_with_profile,
    score_weights,
    with_source_matches,
)
from coppice.settings import INBETWEEN, ProfileSettings
from coppice.sources.outputs import resolve_output_folder, save
from coppice.sources.profile_store import read_published_sets
from coppice.sources.tables import read_table

_TOP_K_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def assign_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each incoming application its matching active profile, or the neutral type.

    A profile matches if the application has every value in its rule, using null-safe equality. If
    several match, the longest rule takes precedence, with ties broken by the lowest ``profile_id``.

    Returns one row per application with its ``profile_id``, ``profile_type`` and rule ``depth``.
    The ``assignments`` table also records the creation time of the profile set used.
    """
    arrivals = read_table(spark, data_dir, "arrivals")
    published = read_published_sets(spark, data_dir)
    created_at = get_latest_release_time(published)
    rules = RuleBook.of_published(get_release_profiles(published, created_at), FEATURES)
    assignments = deduplicate_with_profile(arrivals, rules).withColumn(
        "set_created_at", moment(created_at)
    )
    return save(
        resolve_output_folder(spark, output_dir) / "assignments", assignments
    ).drop("set_created_at")


def assign_as_of_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time assignments using the profile set active at each submission.

    Later sets never change a row, so the result can be used to audit past handling. Applications
    submitted before the first set have a null ``set_created_at`` and the type ``inbetween``.
    """
    assignments = assign_arrivals_at_submission(spark, data_dir)
    return assignments.select(
        "application_id", "set_created_at", "profile_id", "profile_type"
    )


def reassign_open_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign open applications using the latest profile set, leaving decided ones unchanged.

    ``is_open`` is true until an application has any decision. If ``standing_assignments`` does not
    exist, it is initialized from the previous set, and that initial type is kept as ``old_type``.
    Only changed rows are upserted, so the job is idempotent.

    Returns the updated table.
    """
    published = read_published_sets(spark, data_dir)
    tables = (read_table(spark, data_dir, name) for name in ("arrivals", "decisions"))
    assignments = CurrentAssignments(resolve_output_folder(spark, output_dir), *tables)
    latest_time = get_latest_release_time(published)
    assignments.start_under(
        get_release_profiles(
            published, get_latest_release_time(published, before=latest_time)
        )
    )
    return assignments.move_to(get_release_profiles(published, latest_time))


def explain_assignments(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Return each application's tree node and the reason it does or does not have a profile.

    ``node_path`` is the deepest matching node in the unpruned tree of historical cases, and
    ``profile_path`` is the profile at or above it. Without a profile, ``reason`` is ``too_shallow``,
    ``neutral`` or ``split`` (the node has deeper profiles, none of which match). Explanations are
    computed once per node and then looked up for each application.
    """
    nodes = grow_tree(read_table(spark, data_dir, "applications"), settings)
    labelled_nodes = with_fates(
        nodes.select("path", "depth", "profile_type"), settings.min_depth
    )
    tree = materialize(labelled_nodes.select("path", "profile_type", "fate")).frame
    profile_rules = RuleBook.of_paths(tree.filter("fate = 'profile'"), ["path"])
    columns = {
        "node_path": col("path"),
        "node_type": col("profile_type"),
        "profile_path": col("profile.path"),
        "reason": (
            when(col("profile").isNotNull(), "profile")
            .when(size("path") < settings.min_depth, "too_shallow")
            .when(col("profile_type") == INBETWEEN, "neutral")
            .otherwise("split")
        ),
    }
    node_rules = RuleBook.of_paths(
        profile_rules.with_best(tree, "profile").withColumns(columns), [*columns]
    )
    arrivals = deduplicate_with_path(
        read_table(spark, data_dir, "arrivals"), settings.features
    )
    return (
        node_rules.with_best(arrivals, "node")
        .select("application_id", "node.*")
        .drop("rank")
    )


def match_arrivals_to_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's profile type and its source matches as of the time of receipt.

    These are the two inputs to scoring. ``reports`` counts the distinct reports about the applicant
    made by the listed ``sources`` up to that time. If there are none, ``profile_decides`` is true
    and the profile alone determines the handling track.
    """
    arrivals = read_table(spark, data_dir, "arrivals")
    rules = load_active_rules(spark, data_dir)
    assignments = deduplicate_with_profile(
        arrivals, rules, "applicant_id", "received_at"
    )
    matches = with_source_matches(
        spark, data_dir, assignments.drop("profile_id", "depth")
    )
    report_columns = ("reports", "sources", "last_reported_at")
    return matches.select(
        "application_id", *report_columns, "profile_type", "profile_decides"
    )


def weigh_handling_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score source matches and profile type, and assign a fast, regular or intensive track.

    A track tells a case worker how much effort to expect; it is not a decision. Each row includes
    the profile and source points that make up its ``score``. Points come from ``score_weights``,
    and the minimum score for each track comes from ``track_limits``.
    """
    matches = match_arrivals_to_sources(spark, data_dir).drop("last_reported_at")
    return score_matches(matches, score_weights(spark, data_dir))


def review_sample(
    spark: SparkSession, data_dir: str, per_profile: int = 5, unmatched: int = 100
) -> DataFrame:
    """Draw a stratified sample of applications for manual review, with sampling weights.

    There is one stratum per active profile and one for unmatched applications. The ids with the
    lowest SHA-256 digests are selected, so an auditor can reproduce the sample with any tool.
    """
    arrivals = read_table(spark, data_dir, "arrivals")
    assignments = deduplicate_with_profile(arrivals, load_active_rules(spark, data_dir))
    stratum_counts = assignments.groupBy(col("profile_id").alias("stratum")).count()
    quota = when(col("profile_id").isNull(), unmatched).otherwise(per_profile)
    hashed = assignments.withColumn(
        "digest", sha2(col("application_id").cast("string"), 256)
    )
    max_quota = max(per_profile, unmatched)
    if max_quota <= int(spark.conf.get(_TOP_K_LIMIT)):
        # With a small rank limit, each task shuffles only its local top-k rows per stratum.
        rank = row_number().over(Window.partitionBy("profile_id").orderBy("digest"))
        ranked = hashed.withColumn("draw_rank", rank).filter(
            col("draw_rank") <= max_quota
        )
    else:
        indexed = with_row_index(hashed, "place", ["digest"], by=["profile_id"])
        ranked = indexed.withColumn("draw_rank", col("place") + 1)
    sampled = ranked.filter(col("draw_rank") <= quota)
    return sampled.join(
        stratum_counts, col("profile_id").eqNullSafe(col("stratum"))
    ).select(
        "application_id",
        "profile_id",
        "profile_type",
        col("draw_rank").cast("int"),
        (col("count") / least("count", quota)).alias("weight"),
    )
