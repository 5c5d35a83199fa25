"""Default settings for jobs that run on the application tables.

The thresholds are tuned to the synthetic sample tables and are not recommendations for real data.
"""

from coppice.settings import CHANCE, RISK, ProfileSettings

FEATURES = (
    "purpose",
    "channel",
    "office",
    "sponsored",
    "stay_band",
    "entry_type",
    "sector",
)
SOURCES = tuple(f"src_{number}" for number in range(1, 9))

DEFAULT_PROFILE_SETTINGS = ProfileSettings(
    features=FEATURES,
    chance_max_hit=2,
    chance_max_refusal=8,
    risk_min_hit=12,
    min_group_size=25,
    source_columns=SOURCES,
)

# Fallbacks for scoring without the weight tables. If no source matches the applicant, the profile
# alone determines the track. An applicant with any source match is never on the fast track.
EXAMPLE_POINTS = {CHANCE: -1, RISK: 2, **dict.fromkeys(SOURCES, 2)}
EXAMPLE_TRACKS = {"fast": None, "regular": 0, "intensive": 2}

# Lookback window for cases, in calendar years and as a fixed number of days.
HISTORY_YEARS = 5
HISTORY_DAYS = 1826
