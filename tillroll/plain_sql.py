"""Reference queries that define each job's expected output in plain DuckDB SQL, ignoring scalability.

Each query is named after its job and stored in the `sql` directory next to the job's module. It reads
the input tables through views of the same names. The tests compare every job with its reference query.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_VIEWS_PATH = Path(__file__).parent / "sources" / "sql" / "shared_views.sql"


def load_job_sql(job: Callable) -> str | None:
    """Load the job's runnable reference query, or return None if the job has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_shared_views(sql_path.read_text("utf-8")) if sql_path.exists() else None


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a query."""
    return f"{SHARED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{query})"
