"""travel_cover: a Spark-native travel-insurance data engine.

Validates and loads a travel insurer's tables, prices trips in exact decimals,
applies the contract, claim, assessment, payout and closure rules to whole
tables or streams of requests, and builds the portfolio reports.
"""

from travel_cover.model import Context, Portfolio

__all__ = ["Context", "Portfolio"]


def reference_sql(name: str) -> str | None:
    """The DuckDB statement stating what query `name` returns, when one is
    kept beside its operator (a `<name>.sql` file), else None."""
    from importlib import resources

    for package in ("travel_cover.operators", "travel_cover.plans", "travel_cover.streaming"):
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    return None


def reference_sql_names() -> list[str]:
    """Names of every query that has a kept DuckDB statement."""
    from importlib import resources

    names = []
    for package in ("travel_cover.operators", "travel_cover.plans", "travel_cover.streaming"):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
