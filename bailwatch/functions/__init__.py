"""Column expressions: text cleaning, dates, lease rules and HTML markup."""

from bailwatch.functions.dates import (format_dash, format_iso, format_slash, is_valid_day_first,
                                       parse_date_lenient, parse_day_first)
from bailwatch.functions.leases import (AS_WRITTEN, INTENDED, LEASE_TYPE_LABELS, Preset,
                                        decode_lease_type, due_by_code, due_by_label, entered_on,
                                        is_commercial, lease_type, notice_date, on_watchlist,
                                        preset)
from bailwatch.functions.text import (cast_to_text, display_cell, html_escape, name_key,
                                      null_if_contains, tenant_key)

__all__ = [
    "AS_WRITTEN", "INTENDED", "LEASE_TYPE_LABELS", "Preset", "cast_to_text", "decode_lease_type",
    "display_cell", "due_by_code", "due_by_label", "entered_on", "format_dash", "format_iso",
    "format_slash", "html_escape", "is_commercial", "is_valid_day_first", "lease_type", "name_key",
    "notice_date", "null_if_contains", "on_watchlist", "parse_date_lenient", "parse_day_first",
    "preset", "tenant_key",
]
