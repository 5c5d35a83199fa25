"""Publish profile sets to the store and rebuild them from their stored provenance."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from coppice.functions.paths import feature_types
from coppice.functions.times import moment
from coppice.operators.export import to_published_format, with_provenance
from coppice.operators.pruning import find_profiles
from coppice.operators.tree import count_groups_for_builds
from coppice.settings import ProfileSettings, SettingsError
from coppice.sources.dataset_version import dataset_version, load_dataset_version
from coppice.sources.profile_store import ProfileStore, compute_set_key
from coppice.sources.tables import resolve_data_dir, read_raw_table

log = logging.getLogger(__name__)

_METRIC_COLUMNS = ("profile_type", "size", "hit_rate", "refusal_rate", "source_counts")


def publish_sets(
    store: ProfileStore, data_dir: str, dataset: str, builds: Sequence[ProfileSettings]
) -> list[str]:
    """Run ``publish_set`` for each build. Builds with the same features share one aggregation."""
    spark = store.folder.spark
    cases = read_raw_table(spark, data_dir, dataset)
    version = dataset_version(spark, data_dir, dataset)
    set_keys = {build: compute_set_key(build, dataset, version) for build in builds}
    unpublished = [build for build, key in set_keys.items() if not store.has(key)]
    counts_by_key = {
        set_keys[build]: groups
        for build, groups in count_groups_for_builds(cases, unpublished).items()
    }
    return [
        publish_set(store, data_dir, dataset, build, counts_by_key) for build in builds
    ]


def publish_set(
    store: ProfileStore,
    data_dir: str,
    dataset: str,
    settings: ProfileSettings,
    counts_by_key: Mapping[str, DataFrame] | None = None,
) -> str:
    """Build and publish the set for the current version of ``dataset``, and return its key.

    The build is skipped if the set already exists. A new set is timestamped after all existing
    sets, regardless of clock skew, so it becomes the active set unless it has no profiles.

    ``counts_by_key`` holds precomputed group counts by set key, so counts from an older dataset
    version are never reused.
    """
    spark = store.folder.spark
    cases = read_raw_table(spark, data_dir, dataset)
    version = dataset_version(spark, data_dir, dataset)
    key = compute_set_key(settings, dataset, version)
    if store.has(key):
        log.info(
            "%s already holds the set for %s at version %s",
            store.table,
            dataset,
            version,
        )
        return key

    max_id, latest_created_at = (
        store.read().agg(F.max("profile_id"), F.max("created_at")).first()
    )
    now = datetime.now(UTC).replace(tzinfo=None)
    types = feature_types(cases, settings.features)
    group_counts = counts_by_key.get(key) if counts_by_key else None
    profiles = to_published_format(
        find_profiles(cases, settings, counted=group_counts), settings, types
    )
    metadata_columns = {
        "profile_id": col("profile_index") + (max_id or 0) + 1,
        "created_at": moment(
            max(now, latest_created_at + timedelta(microseconds=1))
            if latest_created_at
            else now
        ),
        "dataset_location": lit(resolve_data_dir(spark, data_dir)),
    }
    store.add(
        key,
        with_provenance(profiles, settings, dataset, version).withColumns(
            metadata_columns
        ),
    )
    log.info("published set %s in %s", key, store.table)
    return key


def rebuild_sets(store: ProfileStore, keys: Sequence[str]) -> DataFrame:
    """Return the union of the ``rebuild_set`` results for ``keys``.

    The cases are reloaded, with one scan for all sets that share a dataset version and features.
    """
    builds_by_dataset = defaultdict(dict)
    for key in keys:
        provenance = _get_set_provenance(store, key)
        dataset_ref = (
            provenance.dataset_location,
            provenance.dataset,
            provenance.dataset_version,
        )
        builds_by_dataset[dataset_ref][key] = ProfileSettings.from_stored(
            provenance.asDict()
        )
    counts_by_key = {}
    for dataset_ref, builds in builds_by_dataset.items():
        if len(builds) > 1:
            counts_by_build = count_groups_for_builds(
                load_dataset_version(store.folder.spark, *dataset_ref), builds.values()
            )
            counts_by_key |= {
                key: counts_by_build.get(build) for key, build in builds.items()
            }
    return reduce(
        DataFrame.union,
        (rebuild_set(store, key, counts_by_key.get(key)) for key in keys),
    )


def rebuild_set(
    store: ProfileStore, key: str, group_counts: DataFrame | None = None
) -> DataFrame:
    """Rebuild the set ``key`` from its provenance alone and compare it with the stored set.

    Returns one row per ``path`` in either set, with the provenance, the ``stored`` and ``rebuilt``
    metrics, and the ``outcome``: reproduced, changed, missing (stored only) or new (rebuilt only).
    The cases are scanned unless precomputed ``group_counts`` are provided.
    """
    stored_profiles = store.read(key)
    provenance = _get_set_provenance(store, key)
    settings = ProfileSettings.from_stored(provenance.asDict())
    dataset_ref = (provenance.dataset, provenance.dataset_version)
    cases = load_dataset_version(
        store.folder.spark, provenance.dataset_location, *dataset_ref
    )

    stored_metrics = stored_profiles.selectExpr(
        "features.value AS path",
        "profile_type",
        "size",
        "hit_percentage AS hit_rate",
        "refusal_percentage AS refusal_rate",
        "hit_counts.hits AS source_counts",
    ).select("path", struct(*_METRIC_COLUMNS).alias("stored"))
    rebuilt_profiles = find_profiles(cases, settings, counted=group_counts)
    rebuilt_metrics = rebuilt_profiles.select(
        "path", struct(*_METRIC_COLUMNS).alias("rebuilt")
    )
    outcome = (
        when(col("rebuilt").isNull(), "missing")
        .when(col("stored").isNull(), "new")
        .when(col("stored") == col("rebuilt"), "reproduced")
        .otherwise("changed")
    )
    comparison = stored_metrics.join(rebuilt_metrics, "path", "full").withColumn(
        "outcome", outcome
    )
    return with_provenance(comparison, settings, *dataset_ref).withColumn(
        "set_key", lit(key)
    )


def _get_set_provenance(store: ProfileStore, key: str) -> Row:
    """Return an arbitrary row of the set ``key``, since all its rows share the same provenance."""
    provenance = store.read(key).first()
    if provenance is None or provenance.dataset_location is None:
        raise SettingsError(
            f"{store.table} has no set {key} that records how it was built"
        )
    return provenance
