"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file states, in DuckDB's dialect over the tables
``camera_readings``, ``reading_lines`` and ``cameras``, what the job of the
same name returns.  The tests run both and compare them; the SQL is a
specification, never the way the job is executed.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("roadflow.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
