"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file selects from views named after the export tables
(review_export, product_export, load_batches). Tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
