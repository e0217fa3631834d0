"""Fixed vocabulary of the training-load warehouse.

Metric names are the column form of the device service's slugs. The lists,
rollup rules, groups, spans and thresholds below are the values every job
agrees on; operators take them as defaults and accept overrides.
"""

from __future__ import annotations

# The 26 metrics the load analysis uses, in report order.
ANALYSED_METRICS = (
    "accel_load_density_index",
    "acceleration_density",
    "acceleration_load_average",
    "average_distance_session",
    "average_duration_session",
    "explosive_efforts",
    "explosive_efforts_per_minute",
    "gen2_acceleration_band2plus_average_effort_count",
    "gen2_acceleration_band2plus_total_distance",
    "gen2_acceleration_band7plus_average_effort_count",
    "gen2_acceleration_band7plus_total_distance",
    "gen2_velocity2_band8_total_effort_count",
    "high_speed_running_avg",
    "hsd_yds_pct",
    "hsd_yds_70pct_lt",
    "max_effort_acceleration",
    "max_effort_deceleration",
    "max_vel",
    "meterage_per_minute",
    "percentage_max_velocity",
    "player_load_per_minute",
    "total_acceleration_load",
    "total_distance_y_5mph_lt",
    "total_duration",
    "total_player_load",
    "velocity2_band8_total_distance",
)

# The 11 further metrics the statistics request asks for and the daily table keeps.
EXTRA_METRICS = (
    "athlete_max_velocity",
    "average_distance",
    "average_player_load_session",
    "gen2_acceleration_band2plus_total_effort_count",
    "gen2_acceleration_band7plus_total_effort_count",
    "gen2_velocity_band8_average_effort_distance",
    "gen2_velocity_band8_total_effort_count",
    "high_speed_running",
    "sprint_count_b7plus_gen_2",
    "total_distance",
    "velocity2_band8_average_distance",
)

ALL_METRICS = ANALYSED_METRICS + EXTRA_METRICS

# Daily rollup rule per metric: peaks and rates take the day's maximum,
# the deceleration peak (a negative number) the minimum, everything else the sum.
MAX_METRICS = frozenset(
    {
        "accel_load_density_index",
        "acceleration_density",
        "acceleration_load_average",
        "explosive_efforts_per_minute",
        "gen2_acceleration_band2plus_average_effort_count",
        "hsd_yds_pct",
        "max_effort_acceleration",
        "max_vel",
        "meterage_per_minute",
        "percentage_max_velocity",
        "player_load_per_minute",
        "athlete_max_velocity",
    }
)
MIN_METRICS = frozenset({"max_effort_deceleration"})


def rollup_rule(metric: str) -> str:
    """'min', 'max' or 'sum' for a metric's daily rollup."""
    if metric in MIN_METRICS:
        return "min"
    if metric in MAX_METRICS:
        return "max"
    return "sum"


# Metric groups scored together; a metric may sit in several groups.
METRIC_GROUPS = {
    "summary": (
        "accel_load_density_index",
        "acceleration_load_average",
        "gen2_acceleration_band2plus_average_effort_count",
        "gen2_acceleration_band7plus_average_effort_count",
        "gen2_velocity2_band8_total_effort_count",
        "total_distance_y_5mph_lt",
    ),
    "intensity": (
        "acceleration_load_average",
        "gen2_acceleration_band2plus_total_distance",
        "gen2_acceleration_band7plus_total_distance",
        "hsd_yds_pct",
        "hsd_yds_70pct_lt",
        "velocity2_band8_total_distance",
    ),
    "density": (
        "accel_load_density_index",
        "meterage_per_minute",
        "player_load_per_minute",
    ),
    "volume": (
        "average_distance_session",
        "total_player_load",
    ),
}

# Report views: a named metric list, as served to coaches.
METRIC_VIEWS = dict(METRIC_GROUPS)

# Metrics that the dashboard's pages show.
_PRACTICES = (
    "total_player_load",
    "average_distance_session",
    "max_vel",
    "percentage_max_velocity",
    "max_effort_acceleration",
    "explosive_efforts",
    "player_load_per_minute",
    "high_speed_running_avg",
    "gen2_acceleration_band7plus_average_effort_count",
    "gen2_acceleration_band2plus_average_effort_count",
    "accel_load_density_index",
)
TEAM_PAGE = {
    "latest": (
        "average_duration_session",
        "total_player_load",
        "average_distance_session",
        "max_vel",
        "hsd_yds_70pct_lt",
        "player_load_per_minute",
        "accel_load_density_index",
    ),
    "averages": (
        "average_duration_session",
        "total_player_load",
        "average_distance_session",
        "high_speed_running_avg",
        "velocity2_band8_total_distance",
        "player_load_per_minute",
    ),
    "practices": _PRACTICES,
    "ratios": tuple("explosive_efforts_per_minute" if m == "max_effort_acceleration" else m for m in _PRACTICES),
}
ATHLETE_PAGE = (
    "total_player_load",
    "average_distance_session",
    "velocity2_band8_total_distance",
    "high_speed_running_avg",
    "acceleration_load_average",
    "gen2_acceleration_band7plus_average_effort_count",
    "gen2_acceleration_band2plus_average_effort_count",
)
POSITION_PAGE = (
    "average_duration_session",
    "total_player_load",
    "average_distance_session",
    "total_distance_y_5mph_lt",
    "max_vel",
    "percentage_max_velocity",
    "velocity2_band8_total_distance",
    "high_speed_running_avg",
    "max_effort_acceleration",
    "max_effort_deceleration",
    "gen2_acceleration_band7plus_average_effort_count",
    "gen2_acceleration_band2plus_average_effort_count",
    "player_load_per_minute",
    "accel_load_density_index",
    "explosive_efforts_per_minute",
)
_SPREAD = (
    "total_player_load",
    "average_distance_session",
    "max_vel",
    "high_speed_running_avg",
    "player_load_per_minute",
    "gen2_acceleration_band7plus_average_effort_count",
    "gen2_acceleration_band2plus_average_effort_count",
)
SPREAD = {
    "team": (*_SPREAD, "percentage_max_velocity", "explosive_efforts", "accel_load_density_index", "explosive_efforts_per_minute"),
    "position": (*_SPREAD, "velocity2_band8_total_distance"),
}

# Window horizons in calendar days.
SPANS = (7, 14, 21, 28)
TAGGED_SPANS = (14, 21, 28)
ACUTE_SPAN = 7
CHRONIC_SPAN = 28

# Acute:chronic ratio band (problem counts, out-of-range distance, outlier lists).
RATIO_BAND = (0.9, 1.2)
# Band used by the load flags.
FLAG_BAND = (0.8, 1.3)

# Refresh settings: days re-read before the latest stored day, and the look-backs
# the athlete and summary jobs recompute, and the export window.
OVERLAP_DAYS = 5
ATHLETE_LOOKBACK_DAYS = 33
SUMMARY_LOOKBACK_DAYS = 270
EXPORT_DAYS = 90

BACKFILL_START = "2023-01-01T00:00:00Z"

# Availability statuses by priority when one athlete has several rows a day.
AVAILABILITY_PRIORITY = ("Rehab", "Modified", "Full")
# Availability statuses that count as full participation in team summaries.
FULL_PARTICIPATION = ("Full", "Starter")
# Default availability when a roster record has an empty list.
EMPTY_AVAILABILITY = "Full"
# Position recodes applied to roster records.
POSITION_RECODES = {"DB": "SAF"}
# Tag type that carries the session type, and the value used when there is none.
ACTIVITY_TAG_TYPE = "Activity"
NO_TAG = "na"
# Substring that marks match-day session tags.
MATCH_DAY_MARK = "MD"

# Keys of an athlete series and of a team.
ATHLETE_KEYS = ("team_id", "athlete_id")
TEAM_KEYS = ("team_id",)
