"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each file in ``sql/`` is named after the job it describes and reads the
stored tables registered as views under their own names.  The test suite
runs both and compares the results; they are not used by the jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
