"""Jobs that activate profile sets and audit published releases."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    count,
    count_if,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    nanvl,
    schema_of_variant,
    size,
    try_divide,
    when,
)

from coppice.defaults import FEATURES, SOURCES, DEFAULT_PROFILE_SETTINGS
from coppice.functions.strict_json import with_json_object
from coppice.operators.frames import literal_rows, materialize
from coppice.operators.joins import lookup_join
from coppice.operators.linkage import get_decided_applications
from coppice.operators.matching import RuleBook
from coppice.operators.publishing import publish_set, publish_sets, rebuild_sets
from coppice.operators.releases import (
    get_active_profiles,
    release_time_as_of,
    build_release_calendar,
)
from coppice.operators.standing import CurrentAssignments
from coppice.plans.inputs import deduplicate_with_path
from coppice.settings import (
    CHANCE,
    INBETWEEN,
    MIN_DEPTH,
    RISK,
    STORED_KEYS,
    ProfileSettings,
)
from coppice.sources.outputs import resolve_output_folder, save
from coppice.sources.profile_store import ProfileStore, read_published_sets
from coppice.sources.tables import read_table

log = logging.getLogger(__name__)

_REPRODUCED_SCHEMA = """min_depth int, hit_column string, refusal_column string,
    dataset_version bigint, path array<string>, profile_type string, size bigint, hit_rate double,
    refusal_rate double, reproduced boolean"""


def activate_profile_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
    store_table: str | None = None,
) -> DataFrame:
    """Run an end-to-end release: publish a profile set and reassign undecided applications.

    If ``standing_assignments`` is new, it is initialized by assigning all applications under the
    previously active set. The new set then becomes active for every job that uses the store. An
    empty build is a no-op, and rerunning an interrupted job completes it without a duplicate set.

    Returns each application with its ``old_type`` and the stored metadata of its profile.
    """
    store = ProfileStore.open(spark, output_dir, store_table)
    store.start_from(data_dir)
    tables = (read_table(spark, data_dir, name) for name in ("arrivals", "decisions"))
    current_assignments = CurrentAssignments(store.folder.parent, *tables)
    current_assignments.start_under(get_active_profiles(store.read()))
    publish_set(store, data_dir, "applications", settings)
    assignments = current_assignments.move_to(get_active_profiles(store.read()))

    metadata_cols = ("size", "dataset", "dataset_version")
    profiles = store.read().select(
        "profile_id", size("features").alias("depth"), *metadata_cols
    )
    return (
        lookup_join(assignments, materialize(profiles), ["profile_id"])
        .select(
            "application_id",
            "is_open",
            "old_type",
            "profile_type",
            "depth",
            *metadata_cols,
        )
        .fillna(0, "depth")
    )


def reproduce_stored_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
    store_table: str | None = None,
    set_keys: Sequence[str] = (),
) -> DataFrame:
    """Rebuild profile sets from their stored provenance alone and compare them with the originals.

    ``set_keys`` identifies sets in the store. If it is empty, three sets are first published to a
    separate store so that none becomes active: one with ``settings``, one with ``min_depth``
    increased by two, and one that counts only the first source's reports as hits.

    Returns the rebuilt profiles with a ``reproduced`` flag. All mismatches, including stored
    profiles missing from a rebuild, are written to ``reproduction_differences``. The job fails
    if a set references a dataset version that can no longer be read.
    """
    folder = resolve_output_folder(spark, output_dir)
    if set_keys:
        store = ProfileStore.open(spark, output_dir, store_table)
    else:
        store = ProfileStore(folder / "trial_store")
        deeper_settings = replace(settings, min_depth=settings.min_depth + 2)
        variants = (settings, deeper_settings, replace(settings, hit_column=SOURCES[0]))
        keys = publish_sets(store, data_dir, "applications", variants)
        set_keys = [key for key in dict.fromkeys(keys) if not store.read(key).isEmpty()]
    if not set_keys:
        return literal_rows(spark, [], _REPRODUCED_SCHEMA)

    is_mismatch = col("outcome") != "reproduced"
    comparison = materialize(
        rebuild_sets(store, set_keys), differences=count_if(is_mismatch)
    )
    save(folder / "reproduction_differences", comparison.frame.filter(is_mismatch))
    log.info(
        "%d of %d profiles differ", comparison.totals["differences"], comparison.rows
    )
    return comparison.frame.filter("rebuilt IS NOT NULL").select(
        *("min_depth", "hit_column", "refusal_column", "dataset_version", "path"),
        *(
            f"rebuilt.{name}"
            for name in ("profile_type", "size", "hit_rate", "refusal_rate")
        ),
        (~is_mismatch).alias("reproduced"),
    )


def audit_published_profiles(
    spark: SparkSession, data_dir: str, min_depth: int = MIN_DEPTH
) -> DataFrame:
    """Find published profiles that could not have been built with their stored parameters.

    Returns one row per profile and ``fault``: ``bad_parameters``, ``too_shallow`` or
    ``no_statistics``. Profiles with valid parameters are also checked for ``off_order`` (features
    other than the first ones in the configured order), ``too_small``, and ``wrong_type`` (a type
    inconsistent with the profile's rates).
    """
    published = read_published_sets(spark, data_dir)
    parsed = with_json_object(
        published, "stored", "parameter_set", STORED_KEYS.values()
    )
    values = {name: col("stored")[key] for name, key in STORED_KEYS.items()}
    feature_order = _parse_json_string_array(values.pop("features"))
    parameters = {"order": feature_order} | {
        name: _parse_json_number(value) for name, value in values.items()
    }

    def get_rate(name: str) -> Column:
        # Spark treats NaN as greater than any number, so replace it with null to fail all comparisons.
        return nanvl(f"{name}_percentage", lit(None).cast("double"))

    is_chance = (get_rate("hit") <= col("chance_max_hit") / 100) & (
        get_rate("refusal") <= col("chance_max_refusal") / 100
    )
    is_risk = get_rate("hit") >= col("risk_min_hit") / 100
    expected_type = when(is_chance, CHANCE).when(is_risk, RISK).otherwise(INBETWEEN)
    has_valid_params = forall(
        array(*map(isnotnull, parameters)), lambda present: present
    )
    depth = size("features")
    uses_leading_features = (
        size(array_intersect("features.name", F.slice("order", 1, depth))) == depth
    )
    has_rate = col("hit_percentage").isNotNull()
    checks = {
        "bad_parameters": ~has_valid_params,
        "too_shallow": depth < min_depth,
        "no_statistics": col("size").isNull() | ~has_rate,
        "off_order": has_valid_params & ~uses_leading_features,
        "too_small": has_valid_params & (col("size") < col("min_group_size")),
        "wrong_type": has_valid_params
        & has_rate
        & (col("profile_type") != expected_type),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return parsed.withColumns(parameters).select(
        "profile_id", explode(violations).alias("fault"), "created_at"
    )


def release_effect_on_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare refusal rates before and after each release, per profile type transition.

    Profiles are rebuilt from decisions they may have influenced, which risks a feedback loop.
    Decided applications from the periods before and after a release are classified under both sets.
    ``refusal_ratio`` is the refusal rate after the release divided by the rate before it.
    ``relative_ratio`` divides that by the ratio of the control group: applications with the same
    ``old_type`` whose type the release did not change.
    """
    published = read_published_sets(spark, data_dir)
    arrivals = read_table(spark, data_dir, "arrivals")
    with_release = arrivals.withColumn(
        "in_force", release_time_as_of(published, "submitted_at")
    )
    cells = (
        deduplicate_with_path(with_release, FEATURES, "in_force")
        .join(
            get_decided_applications(read_table(spark, data_dir, "decisions")),
            "application_id",
        )
        .groupBy("in_force", "path")
        .agg(count("*").alias("cases"), count_if("refused").alias("refused"))
    )
    releases = build_release_calendar(published).frame.filter(
        "next_created_at IS NOT NULL"
    )
    periods = releases.selectExpr(
        "explode(array(created_at, next_created_at)) AS in_force",
        "created_at AS old_set",
        "next_created_at AS new_set",
    )
    classified = materialize(
        lookup_join(cells, materialize(periods), ["in_force"], "inner", with_release)
    ).frame
    rule_book = RuleBook.of_published(published, FEATURES, by=["created_at"])
    for side in ("old", "new"):
        classified = rule_book.with_type(
            classified.withColumn("created_at", col(f"{side}_set")), f"{side}_type"
        )

    set_col_by_period = {"before": "old_set", "after": "new_set"}
    totals = classified.groupBy("created_at", "old_type", "new_type").agg(
        *(
            expr(
                f"sum(if(in_force = {set_col}, {count_col}, 0)) AS {count_col}_{period}"
            )
            for count_col in ("cases", "refused")
            for period, set_col in set_col_by_period.items()
        )
    )
    refusal_rates = {
        f"refusal_{period}": try_divide(f"refused_{period}", f"cases_{period}")
        for period in set_col_by_period
    }
    unchanged_ratio = F.max(
        when(col("old_type") == col("new_type"), col("refusal_ratio"))
    )
    control_ratio = unchanged_ratio.over(Window.partitionBy("created_at", "old_type"))
    return (
        totals.withColumns(refusal_rates)
        .withColumn("refusal_ratio", try_divide("refusal_after", "refusal_before"))
        .withColumn("relative_ratio", try_divide("refusal_ratio", control_ratio))
        .drop("refused_before", "refused_after")
    )


def _parse_json_number(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def _parse_json_string_array(value: Column) -> Column:
    def is_string(item: Column) -> Column:
        return schema_of_variant(item).eqNullSafe("STRING")

    items = value.try_cast("array<variant>")
    return when(forall(items, is_string), value.try_cast("array<string>"))
