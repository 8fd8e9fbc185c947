"""Reference SQL fragments for checking jobs against an independent engine.

The jobs' reference SQL (DuckDB dialect) repeats the same time rule many
times; these helpers spell it once.  They build text only.
"""

from __future__ import annotations


def duck_local_ms(col: str) -> str:
    """DuckDB expression: epoch ms of valid 'yyyy-MM-dd HH:mm:ss' text at +08:00."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN epoch_ms(try_strptime({col} || ' +0800', '%Y-%m-%d %H:%M:%S %z')) END)"
    )
