"""Reminder messages: one outbox row per portfolio and day.

Each message holds two HTML tables, the leases due that day and the whole
watchlist, both latest end date first, plus a note on the source workbook.
Watch and due rows come out of one pass over the joined leases (a row is
flagged with the tables it belongs to), are rendered to ``<tr>`` text on the
executors and concatenated in two steps (per portfolio and end date, then
per portfolio over the dates), so no task sorts a whole large portfolio.
Portfolio-level tables (provenance, rejections, the rendered tables) hold one
row per portfolio and day and are joined as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bailwatch.functions.dates import format_dash, format_iso, format_slash
from bailwatch.functions.html import (MESSAGE_PARTS, SUBJECT, TENANT_MESSAGE_HEAD, TENANT_MESSAGE_TAIL,
                                      message_body, table_row, wrap_table)
from bailwatch.functions.leases import (AS_WRITTEN, COMMERCIAL_CODE, STANDARD_NOTICE_DAYS, Preset, is_commercial,
                                        lease_type, on_watchlist, preset as to_preset)
from bailwatch.functions.text import with_name_key
from bailwatch.operators.ordering import chunked_concat, running_total_by_day
from bailwatch.plans.calendar import due_days
from bailwatch.plans.leases import TIE_BREAK, due_condition
from bailwatch.session import store

KEYS = ["as_of", "portfolio_id"]
MESSAGE_COLUMNS = ["portfolio_id", "as_of", "sender", "recipient", "subject", "text_body",
                   "html_body", "has_due"]
ENTRY_COLUMNS = ["as_of", "portfolio_id", "kind", "mandate_id", "lease_type", "tenant", "address",
                 "end_date"]


def day_entries(joined: DataFrame, as_of: Column, p: Preset | str = AS_WRITTEN) -> DataFrame:
    """Rows of the two tables for one day: ``kind`` is 'watch' or 'due'; a
    lease in both tables gives two rows."""
    p = to_preset(p)
    watch = on_watchlist("type_code", "end_date", as_of)
    due = due_condition(p, as_of)
    kinds = F.array_compact(F.array(F.when(due, F.lit("due")), F.when(watch, F.lit("watch"))))
    return (joined.where(watch | due)
            .select(as_of.alias("as_of"), "portfolio_id", F.explode(kinds).alias("kind"),
                    "mandate_id", lease_type("type_code", p).alias("lease_type"), "tenant",
                    "address", "end_date"))


def end_date_texts(joined: DataFrame, first_day: Column, last_day: Column, p: Preset | str = AS_WRITTEN) -> DataFrame:
    """Per portfolio the table rows of its leases, as ``texts``: one entry per
    end date, latest first.

    Leases with one end date differ in their days only by being commercial or
    not, so whole texts can serve every day: ``all``, those that are not
    commercial (``std``) and those that are (``com``). A watchlist text that no
    day of the range shows is null, so a long one is seldom held twice.
    """
    p = to_preset(p)
    relevant = joined.where(F.date_add("end_date", STANDARD_NOTICE_DAYS) <= last_day)
    is_due_in_range = F.exists(due_days(p), lambda d: (d >= first_day) & (d <= last_day))
    commercial = F.lit(COMMERCIAL_CODE)
    rows = relevant.withColumn("lease_type", lease_type("type_code", p)).select(
        "portfolio_id", "end_date", *TIE_BREAK, is_commercial("type_code").alias("_com"),
        on_watchlist(commercial, "end_date", last_day).alias("_all_shown"),
        (~on_watchlist(commercial, "end_date", first_day)).alias("_std_shown"),
        _table_row(F.lit("watch")).alias("_watch"),
        F.when(is_due_in_range, _table_row(F.lit("due"))).alias("_due"))
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in TIE_BREAK)

    def text(value: str, alias: str) -> Column:
        return F.expr(f"listagg({value}, '') WITHIN GROUP (ORDER BY {order})").alias(alias)

    per_day = rows.groupBy("portfolio_id", "end_date").agg(
        text("IF(_all_shown, _watch, NULL)", "watch_all"),
        text("IF(_com OR NOT _std_shown, NULL, _watch)", "watch_std"),
        text("_due", "due_all"), text("IF(_com, NULL, _due)", "due_std"), text("IF(_com, _due, NULL)", "due_com"))
    entry = F.struct("end_date", "watch_all", "watch_std", "due_all", "due_std", "due_com")
    return per_day.groupBy("portfolio_id").agg(F.sort_array(F.collect_list(entry), asc=False).alias("texts"))


def tables_of_day(as_of: Column, p: Preset) -> tuple[Column, Column]:
    """The due and watch table bodies of ``as_of`` from ``texts``; null when empty."""
    commercial, standard = F.lit(COMMERCIAL_CODE), F.lit("")

    def watch(t: Column) -> Column:
        # other leases reach their notice date long before commercial ones
        return (F.when(on_watchlist(commercial, t.end_date, as_of), t.watch_all)
                .when(on_watchlist(standard, t.end_date, as_of), t.watch_std))

    def due(t: Column) -> Column:
        com = due_condition(p, as_of, commercial, t.end_date)
        std = due_condition(p, as_of, standard, t.end_date)
        return F.when(com & std, t.due_all).when(std, t.due_std).when(com, t.due_com)

    return tuple(F.nullif(F.array_join(F.transform("texts", pick), ""), F.lit("")) for pick in (due, watch))


def _table_row(kind: Column) -> Column:
    """A lease's table row; due tables show the end date as yyyy-MM-dd,
    the watchlist as dd-MM-yyyy."""
    date_text = F.when(kind == "due", format_iso("end_date")).otherwise(format_dash("end_date"))
    return table_row(F.col("mandate_id"), F.col("lease_type"), F.col("tenant"), F.col("address"),
                     date_text)


def rendered_tables(entries: DataFrame) -> DataFrame:
    """Per ``(as_of, portfolio_id)``: the due and watch table bodies and
    their row counts. Due dates show as yyyy-MM-dd, watchlist dates as
    dd-MM-yyyy."""
    rows = entries.withColumn("_tr", _table_row(F.col("kind")))
    bodies = chunked_concat(rows, KEYS + ["kind"], "_tr", "end_date", TIE_BREAK, alias="_body",
                            count_alias="_n")
    is_due = F.col("kind") == "due"
    return bodies.groupBy(*KEYS).agg(
        F.max(F.when(is_due, F.col("_body"))).alias("due_body"),
        F.max(F.when(~is_due, F.col("_body"))).alias("watch_body"),
        F.coalesce(F.sum(F.when(is_due, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_due"),
        F.coalesce(F.sum(F.when(~is_due, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_watch"))


def kept_portfolios(provenance: DataFrame, rejected: DataFrame) -> DataFrame:
    """Provenance rows of portfolios that are not rejected."""
    return provenance.join(rejected.select("portfolio_id"), "portfolio_id", "left_anti")


def messages(tables: DataFrame, sender: str, recipient: str, p: Preset | str = AS_WRITTEN,
             parts: tuple[str, ...] = MESSAGE_PARTS) -> DataFrame:
    """The outbox rows: one message per portfolio and day, gated by the
    preset's send rule (as written, always sent). ``tables`` holds each one's
    provenance and table bodies, null where a table has no rows."""
    p = to_preset(p)
    has_due = F.col("due_body").isNotNull()
    html = message_body(wrap_table(F.col("due_body")), wrap_table(F.col("watch_body")),
                        F.col("source_path"), format_slash("source_date"), parts)
    out = tables.select(
        "portfolio_id", "as_of", F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"),
        F.lit(SUBJECT).alias("subject"), html.alias("text_body"), html.alias("html_body"),
        has_due.alias("has_due"))
    return out.where(send_rule(F.col("as_of"), F.col("has_due"), p.always_send))


def send_rule(as_of: Column, has_due: Column, always: bool) -> Column:
    """Send when always, on the first day of a month, or when something is due."""
    return F.lit(always) | (F.dayofmonth(as_of) == 1) | has_due


def digest(joined: DataFrame, provenance: DataFrame, rejected: DataFrame, as_of: Column,
           sender: str, recipient: str, p: Preset | str = AS_WRITTEN,
           parts: tuple[str, ...] = MESSAGE_PARTS) -> DataFrame:
    """The messages of one day; ``parts`` is the wording around the tables."""
    days = kept_portfolios(provenance, rejected).withColumn("as_of", as_of)
    tables = days.join(rendered_tables(day_entries(joined, as_of, p)), KEYS, "left")
    return messages(tables, sender, recipient, p, parts).select(*MESSAGE_COLUMNS)


def digest_range(joined: DataFrame, provenance: DataFrame, rejected: DataFrame, first_day: Column,
                 last_day: Column, sender: str, recipient: str,
                 p: Preset | str = AS_WRITTEN) -> DataFrame:
    """The messages of every day of a range, as separate runs would give.

    Texts are shuffled once per portfolio and put together for each day after
    that, so what moves does not grow with the number of days. Days are listed
    before the texts join them, so a task makes one message at a time; listed
    afterwards, all messages of a portfolio would be in memory at once.
    """
    p = to_preset(p)
    texts = end_date_texts(joined, first_day, last_day, p)
    days = kept_portfolios(provenance, rejected).withColumn("as_of", F.explode(F.sequence(first_day, last_day)))
    due, watch = tables_of_day(F.col("as_of"), p)
    return messages(days.join(texts, "portfolio_id", "left").withColumns({"due_body": due, "watch_body": watch}), sender, recipient, p).select(
        *MESSAGE_COLUMNS)


def message_parts(joined: DataFrame, provenance: DataFrame, rejected: DataFrame, as_of: Column, sender: str,
                  recipient: str, max_bytes: int, p: Preset | str = AS_WRITTEN) -> DataFrame:
    """The messages of one day as numbered parts of at most ``max_bytes``, unless
    a single table row is longer.

    Rows keep their order over the parts, due ones first. Where a part ends
    follows from the bytes before a row: parts begin anew every half of the room
    for rows, so a part with a row across its end still has room for it; a row
    longer than that half stands alone. Parts are put together from their own
    rows, so no text grows with the portfolio.
    """
    is_due = F.col("kind") == "due"
    table_row_text = _table_row(F.col("kind"))
    rows = store(day_entries(joined, as_of, p).withColumn("_bytes", F.octet_length(table_row_text).cast("bigint")),
                 "message_rows")

    frame = message_body(wrap_table(F.lit("")), wrap_table(F.lit("")), F.col("source_path"), format_slash("source_date"))
    totals = rows.groupBy("portfolio_id").agg(
        F.coalesce(F.sum(F.when(is_due, F.col("_bytes"))), F.lit(0)).alias("_due_bytes"),
        F.sum("_bytes").alias("_all_bytes"))
    kept = kept_portfolios(provenance, rejected).join(totals, "portfolio_id", "left").select(
        "portfolio_id", "source_path", "source_date", F.coalesce("_due_bytes", F.lit(0)).alias("_due_bytes"),
        F.coalesce("_all_bytes", F.lit(0)).alias("_all_bytes"),
        F.greatest(F.lit(max_bytes) - F.octet_length(frame), F.lit(2)).alias("_room"))
    placed = running_total_by_day(rows, ["portfolio_id", "kind"], "end_date", TIE_BREAK, F.col("_bytes"), "_end",
                                  kept.select("portfolio_id", "_due_bytes", "_all_bytes", "_room"))

    half = F.floor(F.col("_room") / 2)
    start = F.col("_end") - F.col("_bytes") + F.when(is_due, 0).otherwise(F.col("_due_bytes"))
    one_part = F.col("_all_bytes") <= F.col("_room")
    part = F.when(one_part, F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(False).alias("alone"))).otherwise(
        F.struct(F.floor(start / half).alias("at"), (F.col("_bytes") > half).alias("alone")))
    order = ", ".join(["end_date DESC", *(f"{c} ASC NULLS FIRST" for c in TIE_BREAK)])

    def body(kind: str) -> Column:
        return F.expr(f"listagg(IF(kind = '{kind}', _tr, NULL), '') WITHIN GROUP (ORDER BY {order})").alias(f"{kind}_body")

    # stored: the parts are numbered from their keys alone
    parts = store(placed.withColumn("_tr", table_row_text).groupBy("portfolio_id", part.alias("_part")).agg(
        body("due"), body("watch"), F.count_if(is_due).alias("n_due"), F.count_if(~is_due).alias("n_watch")),
        "message_parts")
    in_portfolio = Window.partitionBy("portfolio_id")
    numbers = parts.select("portfolio_id", "_part").select(
        "*", F.row_number().over(in_portfolio.orderBy("_part")).alias("part_no"),
        F.count(F.lit(1)).over(in_portfolio).cast("int").alias("n_parts"))
    filled = kept.join(numbers, "portfolio_id", "left").join(parts, ["portfolio_id", "_part"], "left")
    html = message_body(wrap_table(F.col("due_body")), wrap_table(F.col("watch_body")), F.col("source_path"),
                        format_slash("source_date"))
    out = filled.select(
        "portfolio_id", as_of.alias("as_of"), F.coalesce("part_no", F.lit(1)).alias("part_no"),
        F.coalesce("n_parts", F.lit(1)).alias("n_parts"), F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"),
        F.lit(SUBJECT).alias("subject"), html.alias("text_body"), html.alias("html_body"),
        (F.col("_due_bytes") > 0).alias("has_due"), F.coalesce("n_due", F.lit(0).cast("bigint")).alias("n_due"),
        F.coalesce("n_watch", F.lit(0).cast("bigint")).alias("n_watch"))
    return out.where(send_rule(F.col("as_of"), F.col("has_due"), to_preset(p).always_send))


def tenant_messages(watchlist: DataFrame, as_of: Column, sender: str, recipient: str) -> DataFrame:
    """One message per tenant over all portfolios, listing the tenant's leases
    on the watchlist, latest end date first. Spellings of a name that differ in
    case, spacing or accent encoding are one tenant."""
    keyed = with_name_key(watchlist.where(F.col("tenant").isNotNull()), "tenant", "tenant_key")
    row = table_row(*[F.col(c) for c in ("portfolio_id", "mandate_id", "lease_type", "tenant", "address")],
                    format_dash("end_date"))
    tables = chunked_concat(keyed.withColumn("_tr", row), ["tenant_key"], "_tr", "end_date",
                            ["portfolio_id", *TIE_BREAK], alias="_body", count_alias="n_leases",
                            distinct={"n_portfolios": "portfolio_id"})
    html = F.concat(F.lit(TENANT_MESSAGE_HEAD), F.col("_body"), F.lit(TENANT_MESSAGE_TAIL))
    return tables.select("tenant_key", as_of.alias("as_of"), F.lit(sender).alias("sender"),
                         F.lit(recipient).alias("recipient"), F.lit(SUBJECT).alias("subject"),
                         html.alias("html_body"), "n_leases", "n_portfolios")


def html_table(joined: DataFrame, provenance: DataFrame, rejected: DataFrame,
               as_of: Column) -> DataFrame:
    """Each kept portfolio's watchlist as one HTML table, with its row count."""
    entries = day_entries(joined, as_of, AS_WRITTEN).where(F.col("kind") == "watch")
    tables = rendered_tables(entries)
    days = kept_portfolios(provenance, rejected).withColumn("as_of", as_of)
    return (days.join(tables, KEYS, "left")
            .select("portfolio_id", wrap_table(F.col("watch_body")).alias("html"),
                    F.coalesce(F.col("n_watch"), F.lit(0)).cast("bigint").alias("n_rows")))


def due_flags(joined: DataFrame, provenance: DataFrame, rejected: DataFrame, as_of: Column,
              p: Preset | str = AS_WRITTEN) -> DataFrame:
    """Per kept portfolio: whether anything is due on ``as_of``, and how much."""
    p = to_preset(p)
    due = (joined.where(due_condition(p, as_of)).groupBy("portfolio_id")
           .agg(F.count(F.lit(1)).alias("_n")))
    kept = kept_portfolios(provenance, rejected)
    n_due = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (kept.join(due, "portfolio_id", "left")
            .select("portfolio_id", (n_due > 0).alias("has_due"), n_due.alias("n_due")))


def send_gate(flags: DataFrame, as_of: Column, always: bool) -> DataFrame:
    return flags.select("portfolio_id", "has_due",
                        send_rule(as_of, F.col("has_due"), always).alias("send"))
