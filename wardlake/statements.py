"""Reference SQL statements that define the expected output of jobs.

A ``<job>.sql`` file next to a job's module defines the result of its trial run in DuckDB SQL, favoring simplicity over
scalability. Tests run the job and the SQL on the same tables and compare the results. A ``{{name}}`` placeholder expands
to the file of that name; files prefixed with an underscore are used only as shared subqueries.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_statements_by_job() -> dict[str, str]:
    """Return the fully rendered SQL statements, keyed by job name."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def render(template: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"({render(templates[match[1]]).strip()})",
            template,
        )

    return {
        name: render(template)
        for name, template in templates.items()
        if not name.startswith("_")
    }
