"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

``stage_views.sql`` holds the shared views (cleaning, last-line-wins stage, visit fact,
measured visits, weekly totals) as one ``WITH`` list; each ``<job>.sql`` continues it.
The SQL reads the four exports as tables named after them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
