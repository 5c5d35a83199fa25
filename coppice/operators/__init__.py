"""Transformations used by jobs. They take and return DataFrames and never read tables by name.

Building profiles
    ``tree``, ``pruning`` and ``export`` build one profile set. ``sweep`` and ``feature_orders``
    build many at once, and ``forest`` operates on trees stored as parent links.
Applying profiles
    ``matching`` matches rules to cases, ``releases`` selects the profile set, ``weighing`` assigns
    the track, and ``descriptions`` generates readable profile descriptions.
Case data
    ``intake``, ``validation``, ``linkage`` and ``banding`` prepare cases. ``changes``,
    ``case_history`` and ``incremental`` apply corrections.
Statistics and models
    ``marginals``, ``associations``, ``drift``, ``timelines``, ``greedy_order``, ``hit_model`` and
    ``learned_tree``.
Scaling and skew handling
    ``frames`` checkpoints DataFrames and collects metrics, ``joins`` salts hot keys, and ``running``
    splits window partitions.
"""
