"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``<query>.sql`` file computes the same table as the job of that name, over
the input tables registered as views under their names.  ``clean_panel.sql`` is
a shared prefix defining the clean panel as ``clean``.
"""

from __future__ import annotations

from importlib import resources

_PREFIXED = {"clean_panel"}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir()):
        name = entry.name
        if not name.endswith(".sql"):
            continue
        key = name[: -len(".sql")]
        if key in _PREFIXED or key.startswith("_"):
            continue
        text = entry.read_text()
        if "{clean_panel}" in text:
            text = text.replace("{clean_panel}", _read("clean_panel").strip().rstrip(";"))
        if "{monthly_holdings}" in text:
            text = text.replace("{monthly_holdings}", _read("_monthly_holdings").strip().rstrip(";"))
        if "{aligned}" in text:
            text = text.replace("{aligned}", _read("_aligned").strip().rstrip(";"))
        out[key] = text
    return out
