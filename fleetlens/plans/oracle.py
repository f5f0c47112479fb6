"""DuckDB SQL that states independently what some jobs return.

Each ``<job>.sql`` file beside the job modules is a query over the fleet tables,
registered as views under their table names.  The tests compare each job with
its SQL; ``{ignored_wait_types}`` stands for the ignored wait-type list.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
