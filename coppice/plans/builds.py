"""Jobs that build and store profile sets."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    map_from_entries,
    to_date,
    when,
)

from coppice.defaults import FEATURES, HISTORY_YEARS, DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import OutcomeCounts, count_outcomes
from coppice.functions.times import in_years_before, moment, quarter_starts
from coppice.operators.export import run_time, with_provenance
from coppice.operators.feature_orders import build_variant_profiles
from coppice.operators.frames import literal_rows, materialize
from coppice.operators.matching import RuleBook
from coppice.operators.pruning import find_profiles, with_fates
from coppice.operators.publishing import publish_set
from coppice.operators.sweep import sweep_variants
from coppice.operators.tree import aggregate_cells, count_groups, grow_tree
from coppice.plans.inputs import load_labelled_cases, deduplicate_with_path
from coppice.settings import INBETWEEN, ProfileSettings, SettingsError
from coppice.sources.dataset_version import dataset_version
from coppice.sources.outputs import (
    VersionedTable,
    resolve_output_folder,
    bind_folder_to_settings,
    save,
)
from coppice.sources.profile_store import ProfileStore, compute_set_key
from coppice.sources.schemas import check_cases
from coppice.sources.tables import read_raw_table, read_table

log = logging.getLogger(__name__)

_RATES = ("hit_rate", "refusal_rate")
_PROFILE_COLUMNS = ("path", "profile_type", "size", *_RATES)
_QUARTERLY_SCHEMA = """path array<string>, profile_type string, size bigint, hit_rate double,
    refusal_rate double, as_of date"""
# Maximum number of builds per query plan. Additional builds go into subsequent batches.
_SETS_PER_PASS = 32
_DATES_PER_PASS = 8


def build_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "applications",
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Build and prune the outcome tree of a case table, and store its leaves as profiles.

    Cases are split on each feature in turn while groups meet the minimum size. Each group is
    classified by its hit and refusal rates. Pruning removes neutral leaves and redundant children,
    and the remaining leaves that meet the minimum depth become profiles. Profiles are mutually
    exclusive. Any ``dataset`` with categorical features and binary outcomes is supported.

    The profiles are written to ``profiles`` with their creation time, parameters, dataset and
    dataset version. If there are none, an empty table with the full schema is written.
    """
    cases = read_raw_table(spark, data_dir, dataset)
    nodes = grow_tree(cases, settings, [0, *settings.profile_depths])
    version = dataset_version(spark, data_dir, dataset)

    columns = ("path", "depth", "profile_type", "size", *_RATES, "source_counts")
    # Only non-neutral nodes affect the profiles. Keep the root for the total case count.
    required_nodes = nodes.filter(
        (col("profile_type") != INBETWEEN) | (col("depth") == 0)
    )
    tree = materialize(required_nodes.select(*columns), cases=F.max("size"))
    log.info(
        "building from %s at version %s, with %d rows",
        dataset,
        version,
        tree.totals["cases"],
    )

    profiles = (
        with_fates(tree, settings.min_depth).filter("fate = 'profile'").select(*columns)
    )
    folder = resolve_output_folder(spark, output_dir) / "profiles"
    saved_profiles = save(folder, with_provenance(profiles, settings, dataset, version))
    return saved_profiles.select(*columns, "dataset_version")


def publish_profile_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "applications",
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
    store_table: str | None = None,
) -> DataFrame:
    """Build a set of numbered profiles and append it to the catalog table of published sets.

    A new store is seeded from ``published_profiles`` if that table exists. The append is atomic.
    The build is skipped if the store already has a set for this dataset version and these
    settings, so the job is safe to rerun after an interruption. An existing store keeps its
    location, and a conflicting ``output_dir`` is rejected.

    Returns the set as read back from the store, with its rules and source counts as maps.
    """
    check_cases(read_raw_table(spark, data_dir, dataset), settings)
    store = ProfileStore.open(spark, output_dir, store_table)
    store.start_from(data_dir)
    key = publish_set(store, data_dir, dataset, settings)
    return store.read(key).select(
        "profile_index",
        map_from_entries("features").alias("features"),
        map_from_entries("hit_counts").alias("hit_counts"),
        "hit_percentage",
        "refusal_percentage",
        "size",
        "profile_type",
        "created_at",
        "parameter_set",
        "dataset",
        "dataset_version",
    )


def profiles_from_raw_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_end: date = date(2026, 1, 1),
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Label five years of cases from the feeds, build their profiles and store both.

    This is the end-to-end periodic refresh. The cases, as in ``prepare_case_dataset``, are written
    to ``prepared_cases`` with a version derived from ``window_end``, e.g. 20260101. Profiles are
    written to ``profile_sets``, each with the number of ``new_cases`` added by the feeds. A restart
    detects completed stages by their output names and skips them.
    """
    folder = resolve_output_folder(spark, output_dir)
    dataset = "prepared_cases"
    version = int(f"{window_end:%Y%m%d}")
    cases = VersionedTable(folder / dataset)
    if version not in cases.versions():
        cases.replace(load_labelled_cases(spark, data_dir, window_end), version)

    sets_folder = folder / "profile_sets"
    partition = f"set_key={compute_set_key(settings, dataset, version)}"
    columns = ("path", "profile_type", "size", "new_cases", *_RATES, "source_counts")
    if not (sets_folder / partition).exists():
        new_cases = count_if(col("origin") == "new").alias("new_cases")
        profiles = find_profiles(cases.read(version), settings, [new_cases]).select(
            *columns
        )
        sets_folder.publish(
            partition, with_provenance(profiles, settings, dataset, version)
        )
    return (sets_folder / partition).read().select(*columns)


def rebuild_and_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_end: date = date(2024, 1, 1),
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Build profiles from five years of history, store them, and apply them to all arrivals.

    The set is written to ``window_profiles`` and read back for matching. ``window_assignments``
    holds each application's profile path and statistics, or only the type ``inbetween`` if no
    profile matches.
    """
    folder = resolve_output_folder(spark, output_dir)
    in_window = in_years_before("submitted_at", window_end, HISTORY_YEARS)
    recent_cases = read_table(spark, data_dir, "applications").filter(in_window)
    profiles = find_profiles(recent_cases, settings.without_sources()).select(
        *_PROFILE_COLUMNS, to_date(moment(window_end)).alias("window_end")
    )
    version = dataset_version(spark, data_dir, "applications")
    profile_set = with_provenance(profiles, settings, "applications", version)
    rules = RuleBook.of_paths(
        save(folder / "window_profiles", profile_set), _PROFILE_COLUMNS
    )

    arrivals = deduplicate_with_path(
        read_table(spark, data_dir, "arrivals"), settings.features
    )
    assignments = (
        rules.with_best(arrivals, "profile")
        .select("application_id", *(f"profile.{name}" for name in _PROFILE_COLUMNS))
        .fillna(INBETWEEN, "profile_type")
    )
    return save(folder / "window_assignments", assignments)


def profiles_per_parameter_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one profile set per valid row of ``parameter_sets``, reading the cases once.

    The sets are written to ``parameter_set_profiles`` with their parameters as JSON. Invalid rows
    do not fail the job: they are logged and written to ``rejected_parameter_sets`` with a reason.
    """
    valid_sets, rejected_sets = {}, []
    # Safe to collect: this config table has one row per build requested by analysts.
    for row in read_table(spark, data_dir, "parameter_sets").collect():
        try:
            valid_sets[row.set_id] = _parse_settings(row)
        except SettingsError as error:
            log.warning("skipping parameter set %s: %s", row.set_id, error)
            rejected_sets.append({"set_id": row.set_id, "reason": str(error)})
    folder = resolve_output_folder(spark, output_dir)
    rejections = literal_rows(spark, rejected_sets, "set_id bigint, reason string")
    save(folder / "rejected_parameter_sets", rejections)

    cases = read_table(spark, data_dir, "applications")
    cells = aggregate_cells(cases, FEATURES, count_outcomes(DEFAULT_PROFILE_SETTINGS))
    if not valid_sets:
        profiles = _build_profiles_for_parameter_sets(
            cells.limit(0), {0: DEFAULT_PROFILE_SETTINGS}
        )
    else:
        batches = [dict(batch) for batch in batched(valid_sets.items(), _SETS_PER_PASS)]
        cells = materialize(cells).frame if len(batches) > 1 else cells
        profiles = reduce(
            DataFrame.union,
            (_build_profiles_for_parameter_sets(cells, batch) for batch in batches),
        )
    saved_profiles = save(
        folder / "parameter_set_profiles", profiles.withColumn("created_at", run_time())
    )
    return saved_profiles.select("set_id", *_PROFILE_COLUMNS)


def backfill_quarterly_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date(2022, 4, 1),
    last_date: date = date(2024, 1, 1),
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Build profiles as of the first day of each quarter, using a five-year lookback window.

    Each date is a partition of ``quarterly_profiles``. A restart skips existing partitions and
    rebuilds the rest; partial writes never appear under a final partition name. The windows
    overlap, so several are aggregated in a single pass over the cases.
    """
    dates = quarter_starts(first_date, last_date)
    if not dates:
        raise SettingsError(f"no quarter starts from {first_date} to {last_date}")

    cases = read_table(spark, data_dir, "applications")
    folder = bind_folder_to_settings(
        resolve_output_folder(spark, output_dir) / "quarterly_profiles", settings
    )
    existing_partitions = set(folder.names())
    missing_dates = [day for day in dates if f"as_of={day}" not in existing_partitions]
    log.info("building %d of %d dates", len(missing_dates), len(dates))
    for days in batched(missing_dates, _DATES_PER_PASS):
        partition_names = {day: f"as_of={day}" for day in days}
        folder.publish_each(
            _build_profiles_as_of(cases, days, settings), "as_of", partition_names
        )

    in_date_range = col("as_of").between(first_date.isoformat(), last_date.isoformat())
    return (
        folder.read(_QUARTERLY_SCHEMA)
        .filter(in_date_range)
        .select("as_of", *_PROFILE_COLUMNS)
    )


def _parse_settings(row: Row) -> ProfileSettings:
    settings = replace(
        DEFAULT_PROFILE_SETTINGS,
        features=row.features_ordered,
        chance_max_hit=row.chance_max_hit,
        chance_max_refusal=row.chance_max_refusal,
        risk_min_hit=row.risk_min_hit,
        min_group_size=row.min_group_size,
        min_depth=row.min_depth,
    )
    if unknown := [name for name in settings.features if name not in FEATURES]:
        raise SettingsError(f"features names the unknown {', '.join(unknown)}")
    return settings


def _build_profiles_for_parameter_sets(
    cells: DataFrame, parameter_sets: Mapping[int, ProfileSettings]
) -> DataFrame:
    """Build profiles for multiple parameter sets, adding each row's parameters as JSON."""
    set_id = col("variant")
    json_branches = (
        when(set_id == key, settings.parameter_set)
        for key, settings in parameter_sets.items()
    )
    return build_variant_profiles(cells, FEATURES, parameter_sets).select(
        set_id.alias("set_id"),
        *_PROFILE_COLUMNS,
        coalesce(*json_branches).alias("parameter_set"),
        "min_depth",
    )


def _build_profiles_as_of(
    cases: DataFrame, days: Sequence[date], settings: ProfileSettings
) -> DataFrame:
    """Build profiles for multiple overlapping lookback windows in a single pass over the cases."""
    window_filters = {
        f"window_{index}_": in_years_before("submitted_at", day, HISTORY_YEARS)
        for index, day in enumerate(days)
    }
    aggregations = [
        aggregation
        for prefix, in_window in window_filters.items()
        for aggregation in count_outcomes(settings, prefix, in_window)
    ]
    filtered_cases = cases.filter(reduce(or_, window_filters.values()))
    groups = count_groups(
        filtered_cases, settings, settings.profile_depths, aggregations
    )

    type_exprs = [
        OutcomeCounts.named(prefix).profile_type(settings) for prefix in window_filters
    ]
    variant_counts = OutcomeCounts.picked(list(window_filters), "variant")
    return sweep_variants(groups, type_exprs, settings.min_depth).profiles.select(
        "path",
        "profile_type",
        variant_counts.size.alias("size"),
        variant_counts.hit_rate.alias("hit_rate"),
        variant_counts.refusal_rate.alias("refusal_rate"),
        lit(settings.parameter_set).alias("parameter_set"),
        to_date(get(array(*map(moment, days)), "variant")).alias("as_of"),
    )
