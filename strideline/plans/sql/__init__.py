"""DuckDB SQL that states what each job returns, over the landed tables registered as views.

Each ``<job>.sql`` file holds the final SELECT of one job. Files may use the
shared views in ``common.sql`` (clean sessions, activities, rosters, the daily
layers) and the placeholders below for the metric lists, so the statements stay
readable. These statements are a second, independent formulation used to check
the Spark jobs; they are not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources

from strideline import config


def _metric_lists() -> dict[str, str]:
    metrics = config.ALL_METRICS
    rule = {m: config.rollup_rule(m) for m in metrics}
    return {
        "metrics": ", ".join(metrics),
        "finite_metrics": ", ".join(f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in metrics),
        "rollup_metrics": ", ".join(
            f"coalesce(sum({m}), 0) AS {m}" if rule[m] == "sum" else f"{rule[m]}({m}) AS {m}" for m in metrics
        ),
        "analysed": ", ".join(config.ANALYSED_METRICS),
        "analysed_means": ", ".join(f"avg({m}) AS {m}" for m in config.ANALYSED_METRICS),
        "metric_names": ", ".join(f"'{m}'" for m in metrics),
    }


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def oracle_queries() -> dict[str, str]:
    """Job name to a complete DuckDB statement."""
    common = _read("common.sql")
    lists = _metric_lists()
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == "common.sql":
            continue
        body = entry.read_text()
        out[name[: -len(".sql")]] = (common + "\n" + body).format(**lists)
    return out
