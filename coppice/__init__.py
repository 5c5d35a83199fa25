"""Rule-based outcome profiles on Spark: build and prune a tree, then apply its leaves as rules."""

from coppice.operators.export import export_profiles
from coppice.operators.forest import Forest
from coppice.operators.matching import RuleBook, assign, assign_once
from coppice.operators.pruning import (
    drop_shallow_leaves,
    find_profiles,
    prune_tree,
    with_fates,
)
from coppice.operators.tree import grow_tree
from coppice.session import get_session
from coppice.settings import CHANCE, INBETWEEN, RISK, ProfileSettings, SettingsError
from coppice.sources.schemas import SchemaError

__all__ = [
    "CHANCE",
    "INBETWEEN",
    "RISK",
    "Forest",
    "ProfileSettings",
    "RuleBook",
    "SchemaError",
    "SettingsError",
    "assign",
    "assign_once",
    "drop_shallow_leaves",
    "export_profiles",
    "find_profiles",
    "get_session",
    "grow_tree",
    "prune_tree",
    "with_fates",
]
