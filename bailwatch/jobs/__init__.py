"""Entry points: one function per query, taking ``(spark, tables_dir)``.

``tables_dir`` holds the parquet tables ``address_sheet``, ``register_sheet``,
``provenance`` and ``workbook_files``. Parameters have defaults so that each
job can be run as is; pass them to choose another day or setting.
"""

import datetime as _dt

DEFAULT_AS_OF = _dt.date(2025, 6, 2)
"""Run day used when none is given: a Monday, not the first of a month."""

DEFAULT_SENDER = "rappels@agence.example"
DEFAULT_RECIPIENT = "gestion@agence.example"
DEFAULT_FIRST_DAY = _dt.date(2025, 5, 26)
DEFAULT_LAST_DAY = _dt.date(2025, 6, 2)
