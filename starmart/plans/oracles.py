"""DuckDB SQL stating what each query returns, over the raw tables
registered as views under their own names.  The tests compare the Spark jobs
with it.

Queries over the star share the CTEs of ``sql/star.sql``, which restate the
dimension, lookup, tariff and check rules in SQL; a query file that starts
with the line ``-- over the star`` holds only its final SELECT.
"""

from __future__ import annotations

from importlib import resources

_MARK = "-- over the star"


# Packages whose ``sql`` folder holds statements of their queries' results.
_PACKAGES = ("starmart.plans", "starmart.streaming")


def over_star(body: str) -> str:
    """A statement whose body may use the star CTEs of ``sql/star.sql``."""
    body = body.strip()
    if body.startswith(_MARK):
        body = body[len(_MARK):].strip()
    star = resources.files("starmart.plans").joinpath("sql", "star.sql").read_text().strip()
    return star + "\n" + body


def _load() -> dict[str, str]:
    out = {}
    for package in _PACKAGES:
        folder = resources.files(package).joinpath("sql")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if not entry.name.endswith(".sql") or entry.name == "star.sql":
                continue
            body = entry.read_text().strip()
            out[entry.name[:-4]] = over_star(body) if body.startswith(_MARK) else body
    return out


ORACLE_SQL: dict[str, str] = _load()
ORACLE_SQL["import_vote_documents"] = ORACLE_SQL["import_vote_documents"].replace("{documents}", ORACLE_SQL["read_document_store"])
