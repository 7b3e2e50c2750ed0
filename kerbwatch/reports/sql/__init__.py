"""Reference DuckDB SQL for the reports, used by the tests to verify the Spark results.

Each file contains one ``SELECT`` over the input tables. Header comments declare its dependencies
on other files:

* ``-- uses: a, b`` makes ``a.sql`` and ``b.sql`` available as the CTEs ``a`` and ``b``.
* ``-- let pings = a`` overrides ``pings`` with the result of ``a.sql`` in subsequent CTEs.
* ``-- let c = a(pings=b)`` defines ``c`` as ``a.sql`` with ``pings`` overridden by ``b.sql``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_LET_PATTERN = re.compile(r"^-- let (\w+) = (\w+)(?:\((\w+)=(\w+)\))?$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a report has SQL. Approximations, ML models and binary decoding have none."""
    return _get_sql_file(name).is_file()


def statement(name: str, /, **overrides: str) -> str:
    """Build a query with its dependencies as CTEs. ``overrides`` maps inputs to other SQL files."""
    ctes = {
        input_name: statement(replacement)
        for input_name, replacement in overrides.items()
    }

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _get_sql_file(cte_name).read_text(encoding="utf-8")
        for alias, dependency, input_name, replacement in _LET_PATTERN.findall(sql):
            ctes[alias] = (
                statement(dependency, **{input_name: replacement})
                if input_name
                else statement(dependency)
            )
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}\n"


def _get_sql_file(name: str) -> Traversable:
    return files(__name__) / f"{name}.sql"
