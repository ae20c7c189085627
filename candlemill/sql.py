"""DuckDB reference queries for the jobs, stored in ``.sql`` files next to the job code.

They are written for clarity rather than scale, and the tests compare the Spark results against them.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def render_sql(name: str, **substitutions: str) -> str:
    """Render ``<name>.sql``, replacing each ``$key`` with its substitution or else the rendered ``<key>.sql``."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            key: substitutions.get(key) or render_sql(key)
            for key in template.get_identifiers()
        }
    )
