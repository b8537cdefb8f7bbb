"""Composition of SQL texts used as reference definitions of the jobs.

Each job's reference SQL reads the input tables by name and may use the
results of other jobs as named views; ``with_views`` prefixes those views.
"""

from __future__ import annotations


def with_views(sql: str, *views: tuple[str, str]) -> str:
    """``WITH name AS (body), ... <sql>`` for the (name, body) pairs, in order.

    A ``sql`` that starts with its own ``WITH`` keeps its views after these.
    """
    body = sql.strip()
    if not views:
        return body
    ctes = ",\n".join(f"{name} AS (\n{text.strip()}\n)" for name, text in views)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
