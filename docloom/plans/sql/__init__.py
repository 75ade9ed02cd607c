"""Reference definitions of the relational queries in DuckDB SQL, over views named after the input tables.

They serve as documentation and test oracles, and are written for clarity rather than scale. A ``${name}``
placeholder includes the contents of another SQL file in this directory.
"""

from importlib.resources import files
from string import Template


def definition(name: str) -> str:
    """Return the full SQL text of a query, with included files expanded recursively."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: definition(dependency)
            for dependency in template.get_identifiers()
        }
    )
