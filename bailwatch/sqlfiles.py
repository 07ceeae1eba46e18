"""Reference SQL kept beside the queries, for checking them on another engine.

Each ``<name>.sql`` file states in plain SQL what the query of that name
returns, over tables registered under their own names. ``{{> part}}`` pulls
in the shared fragment ``part.sql``; ``{{param}}`` takes a parameter value,
dates written as SQL date literals.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from bailwatch.functions.html import (MESSAGE_PARTS, SUBJECT, TABLE_HEAD, TABLE_TAIL, TENANT_MESSAGE_HEAD,
                                      TENANT_MESSAGE_TAIL)
from bailwatch.functions.leases import LEASE_TYPE_LABELS

SQL_DIR = Path(__file__).resolve().parent / "plans" / "sql"

_INCLUDE = re.compile(r"\{\{>\s*([A-Za-z0-9_]+)\s*\}\}")
_PARAM = re.compile(r"\{\{\s*([A-Za-z0-9_]+)\s*\}\}")


def _literal(value) -> str:
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (dt.date, dt.datetime)):
        return f"DATE '{value.isoformat()[:10]}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def _lease_type_values() -> str:
    return ", ".join(f"({_literal(c)}, {_literal(label)})" for c, label in LEASE_TYPE_LABELS.items())


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def load_sql(name: str, **params) -> str:
    """The SQL of ``name`` with fragments and parameters filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    seen = 0
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: (SQL_DIR / f"{m.group(1)}.sql").read_text(encoding="utf-8"), text)
        seen += 1
        if seen > 10:
            raise ValueError(f"fragments of {name} include each other")
    values = {"lease_type_values": _lease_type_values(), "subject": SUBJECT,
              "table_head": TABLE_HEAD, "table_tail": TABLE_TAIL,
              "tenant_message_head": TENANT_MESSAGE_HEAD, "tenant_message_tail": TENANT_MESSAGE_TAIL,
              **{f"message_part{i}": part for i, part in enumerate(MESSAGE_PARTS)}, **params}

    def fill(m: re.Match) -> str:
        key = m.group(1)
        if key not in values:
            raise KeyError(f"{name}.sql needs parameter {key!r}")
        v = values[key]
        return v if key == "lease_type_values" else _literal(v)

    return _PARAM.sub(fill, text)
