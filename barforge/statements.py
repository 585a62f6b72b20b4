"""Reference implementations of the queries in DuckDB SQL, used to validate results on small datasets.

Each statement is stored as ``sql/<name>.sql`` in the package of the corresponding query. A ``${other}``
placeholder expands to the statement named ``other`` as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the SQL for the named statement with all placeholders expanded."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{load_statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
