"""Reference implementations of the plans in DuckDB SQL, written for clarity rather than scale.

``sql/NAME.sql`` defines the plan of that name over views named after the feeds. It may use the
CTEs in ``sql/shared`` and the macros below. The tests compare each plan with its SQL.
"""

import re
from importlib import resources

from snapfold.schemas import ORDER_STAGES

_SQL = resources.files(__package__) / "sql"

_VALID_TIME = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)"
)
_SQL_MACROS = {
    "utc": "make_timestamp(epoch_us(@))",
    "instant": (
        f"CASE WHEN regexp_full_match(@, '{_VALID_TIME}') "
        "THEN make_timestamp(epoch_us(try_cast(@ AS TIMESTAMPTZ))) END"
    ),
    "cents": "(try_cast(@::VARCHAR AS DECIMAL(30, 2)) * 100)::BIGINT",
    "stage": f"list_position({list(ORDER_STAGES)}, @)",
}


def _read_sql_files(directory) -> dict[str, str]:
    files = [file for file in directory.iterdir() if file.name.endswith(".sql")]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def list_defined_plans() -> list[str]:
    """Return the names of the plans that have a SQL definition."""
    return sorted(_read_sql_files(_SQL))


def get_plan_sql(plan: str) -> str:
    """Return the plan's reference query as one self-contained SQL statement."""
    return expand_sql((_SQL / f"{plan}.sql").read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Return ``statement`` with its shared CTEs prepended and macros expanded."""
    return re.sub(
        rf"\b({'|'.join(_SQL_MACROS)})\(([^()]+)\)",
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]),
        _prepend_shared_ctes(statement),
    )


def _prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` references, directly or transitively."""
    shared_ctes = _read_sql_files(_SQL / "shared")
    required_ctes = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = f"{name} AS (\n{shared_ctes[name]})"

    collect_dependencies(statement)
    if not required_ctes:
        return statement
    return (
        "WITH "
        + ",\n".join(required_ctes.values())
        + f"\nSELECT * FROM (\n{statement})"
    )
