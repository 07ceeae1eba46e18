"""What changed between the exports of a portfolio, and how old they are.

Two exports of one portfolio are two sheets. Sheets are rebuilt by the plans of
:mod:`bailwatch.plans.leases`, which keep apart whatever ``portfolio_id`` tells
apart; here that column holds the pair of portfolio and export while they run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bailwatch.functions.leases import AS_WRITTEN, Preset, entered_on
from bailwatch.functions.text import with_name_key
from bailwatch.operators.joins import salted_join
from bailwatch.plans.leases import address_book, lease_register, rejected_portfolios

# A page footer of the address list, which carries the day of the export.
PAGE_FOOTER = r"^Edité le [0-9]{2}/[0-9]{2}/[0-9]{4} - Page [0-9]+\z"

NEW, OLD = "new", "old"


def stale_exports(provenance: DataFrame, joined: DataFrame, as_of: Column, max_age: int) -> DataFrame:
    """Portfolios whose register export is more than ``max_age`` days old, with
    the number of leases that reached their notice date since."""
    age = F.datediff(as_of, "source_date")
    old = provenance.select("portfolio_id", "source_path", "source_date", age.alias("age")).where(age > max_age)
    # one row per portfolio and day, so that no large portfolio meets the join whole
    entries = (joined.groupBy("portfolio_id", entered_on("type_code", "end_date").alias("_day"))
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_day") <= as_of))
    since = (entries.join(old.select("portfolio_id", "source_date"), "portfolio_id")
             .where(F.col("_day") > F.col("source_date"))
             .groupBy("portfolio_id").agg(F.sum("_n").alias("_entered")))
    return old.join(since, "portfolio_id", "left").select(
        "portfolio_id", "source_path", "source_date", "age",
        F.coalesce("_entered", F.lit(0)).cast("bigint").alias("n_entered"))


def export_books(exports: DataFrame, p: Preset | str = AS_WRITTEN) -> DataFrame:
    """The address book of each export: ``portfolio_id, export_date, mandate_id,
    address``. Page footers, which carry the day of the export, are left out."""
    footer = F.coalesce(F.col("c6").rlike(PAGE_FOOTER), F.lit(False))
    sheets = exports.where(~footer).select(
        F.struct("portfolio_id", "export_date").alias("portfolio_id"), "row_no", "c1", "c6")
    return address_book(sheets, p).select("portfolio_id.*", "mandate_id", "address")


def _in_order(exports: DataFrame) -> DataFrame:
    """The exports of each portfolio, of which there are a few, numbered by date."""
    by_date = Window.partitionBy("portfolio_id").orderBy("export_date")
    return exports.select("portfolio_id", "export_date").distinct().select(
        "*", F.row_number().over(by_date).alias("export_no"), F.lead("export_date").over(by_date).alias("next_date"))


def address_history(exports: DataFrame, p: Preset | str = AS_WRITTEN) -> DataFrame:
    """One row per mandate and run of successive exports in which its address
    stays the same, with the dates between which it was valid. Differences of
    case, spacing and accent encoding do not count."""
    placed = salted_join(export_books(exports, p), _in_order(exports), ["portfolio_id", "export_date"],
                         salt_from=["mandate_id"])
    history = Window.partitionBy("portfolio_id", "mandate_id").orderBy("export_no")
    goes_on = (F.lag("export_no").over(history) == F.col("export_no") - 1) & (F.lag("_key").over(history) == F.col("_key"))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    runs = with_name_key(placed, "address", "_key").withColumn("_begins", begins).withColumn(
        "_run", F.sum("_begins").over(history))
    return runs.groupBy("portfolio_id", "mandate_id", "_run").agg(
        F.min("export_date").alias("valid_from"), F.max_by("next_date", "export_no").alias("valid_to"),
        F.min_by("address", "export_no").alias("address"), F.count(F.lit(1)).alias("n_exports")).drop("_run")


def export_gate(exports: DataFrame, books: DataFrame, max_loss: float) -> DataFrame:
    """Which exports to trust: an export that lost more than ``max_loss`` percent
    of the mandates of the last accepted one before it is held back.

    ``books`` holds the exports' addresses. What two exports have in common is
    counted over all mandates first, so that the exports of a portfolio, a few,
    can then be judged one after the other in a single row.
    """
    order = _in_order(exports)
    listed = salted_join(books.select("portfolio_id", "export_date", "mandate_id"), order.drop("next_date"),
                         ["portfolio_id", "export_date"], salt_from=["mandate_id"])
    seen = listed.groupBy("portfolio_id", "mandate_id").agg(F.collect_set("export_no").alias("_seen"))
    pairs = seen.select("portfolio_id", F.explode("_seen").alias("before"), "_seen").select(
        "portfolio_id", "before", F.explode("_seen").alias("after")).where("before <= after")
    common = pairs.groupBy("portfolio_id", "before", "after").agg(F.count(F.lit(1)).alias("n"))
    shared = common.groupBy("portfolio_id").agg(F.map_from_entries(F.collect_list(
        F.struct(F.struct("before", "after"), "n"))).alias("_common"))
    rows = order.groupBy("portfolio_id").agg(F.sort_array(F.collect_list(F.struct("export_no", "export_date"))).alias("_exports"))

    def mandates(before: Column, after: Column) -> Column:
        return F.coalesce(F.try_element_at("_common", F.struct(before.alias("before"), after.alias("after"))),
                          F.lit(0).cast("bigint"))

    none = F.lit(None).cast("int")
    verdict = "struct<export_date: date, status: string, n_mandates: bigint, n_before: bigint, n_lost: bigint, export_no: int>"

    def judge(state: Column, export: Column) -> Column:
        no, last = export["export_no"], state["last"]
        size = F.when(last.isNull(), 0).otherwise(mandates(last, last)).cast("bigint")
        lost = F.when(last.isNull(), 0).otherwise(size - mandates(last, no)).cast("bigint")
        held = 100 * lost > F.lit(max_loss) * size
        row = F.struct(export["export_date"], F.when(held, "held").otherwise("accepted"), mandates(no, no), size, lost, no)
        return F.struct(F.when(held, last).otherwise(no).alias("last"),
                        F.concat(state["rows"], F.array(row.cast(verdict))).alias("rows"))

    start = F.struct(none.alias("last"), F.array().cast(f"array<{verdict}>").alias("rows"))
    judged = rows.join(shared, "portfolio_id", "left").select(
        "portfolio_id", F.aggregate("_exports", start, judge).alias("_end"))
    return judged.select("portfolio_id", "_end.last", F.inline("_end.rows")).select(
        "portfolio_id", "export_date", "status", "n_mandates", "n_before", "n_lost",
        (F.col("export_no") == F.col("last")).alias("is_current"))


def mandate_address_changes(exports: DataFrame, p: Preset | str = AS_WRITTEN) -> DataFrame:
    """Mandates whose address differs from the one in the portfolio's export
    before; differences of case, spacing and accent encoding do not count."""
    book = export_books(exports, p)

    by_date = Window.partitionBy("portfolio_id").orderBy("export_date")
    earlier = (exports.select("portfolio_id", "export_date").distinct()
               .withColumn("old_date", F.lag("export_date").over(by_date))
               .where(F.col("old_date").isNotNull()))
    history = Window.partitionBy("portfolio_id", "mandate_id").orderBy("export_date")
    pairs = book.select("*", F.lag("export_date").over(history).alias("_seen"),
                        F.lag("address").over(history).alias("old_address"))
    rewritten = pairs.where(F.col("old_address") != F.col("address"))
    compared = salted_join(rewritten, earlier, ["portfolio_id", "export_date"], salt_from=["mandate_id"]).where(
        F.col("_seen") == F.col("old_date"))
    keyed = with_name_key(with_name_key(compared, "old_address", "_old_key"), "address", "_new_key")
    return keyed.where(F.col("_old_key") != F.col("_new_key")).select(
        "portfolio_id", "mandate_id", "old_date", F.col("export_date").alias("new_date"), "old_address",
        F.col("address").alias("new_address"))


def latest_two(registers: DataFrame) -> DataFrame:
    """The two latest register workbooks of each portfolio that has several,
    marked ``export`` 'new' and 'old'."""
    latest = Window.partitionBy("portfolio_id").orderBy(F.col("modification_time").desc(), "path")
    several = F.count(F.lit(1)).over(Window.partitionBy("portfolio_id")) > 1
    ranked = registers.select("portfolio_id", "kind", "path", F.row_number().over(latest).alias("_rank"),
                              several.alias("_several"))
    export = F.when(F.col("_rank") == 1, F.lit(NEW)).otherwise(F.lit(OLD))
    return ranked.where(F.col("_several") & (F.col("_rank") <= 2)).select("portfolio_id", "kind", "path",
                                                                        export.alias("export"))


def incomparable(unreadable: DataFrame, registers: DataFrame) -> DataFrame:
    """Portfolios with an unreadable register export or one with an end date
    that does not parse, and why. ``registers`` is keyed as described above."""
    broken = unreadable.select("portfolio_id", F.lit("unreadable workbook").alias("reason"),
                               F.concat("path", F.lit(": "), "error").alias("detail"))
    detail = F.format_string("%s export, row %d: end date '%s' is not a real d/M/yyyy date",
                             F.col("portfolio_id.export"), F.col("first_row_no"), F.col("bad_value"))
    rejected = rejected_portfolios(registers).select(
        F.col("portfolio_id.portfolio_id").alias("portfolio_id"),
        F.lit("unparsable end date").alias("reason"), detail.alias("detail"))
    return broken.unionByName(rejected)


def register_changes(registers: DataFrame, skipped: DataFrame) -> DataFrame:
    """Mandates whose leases differ between the old and the new register.

    Leases are compared by tenant, type code and end date as a bag: order does
    not matter, repeats count. ``skipped`` lists portfolios to leave out.
    """
    leases = lease_register(registers).select("portfolio_id.*", "mandate_id", "tenant", "type_code", "end_date")
    kept = leases.join(skipped.select("portfolio_id").distinct(), "portfolio_id", "left_anti")
    is_new = F.col("export") == NEW
    alike = (with_name_key(kept, "tenant", "_tenant")
             .groupBy("portfolio_id", "mandate_id", "_tenant", "type_code", "end_date")
             .agg(F.count_if(~is_new).alias("_old"), F.count_if(is_new).alias("_new")))
    mandates = alike.groupBy("portfolio_id", "mandate_id").agg(
        F.sum("_old").alias("n_old"), F.sum("_new").alias("n_new"),
        F.max(F.when(F.col("_old") > 0, F.col("end_date"))).alias("last_end_old"),
        F.max(F.when(F.col("_new") > 0, F.col("end_date"))).alias("last_end_new"),
        F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"))
    change = (F.when(F.col("n_old") == 0, F.lit("added")).when(F.col("n_new") == 0, F.lit("removed"))
              .when(F.col("last_end_new") > F.col("last_end_old"), F.lit("renewed")).otherwise(F.lit("changed")))
    return mandates.where("_differs").select("portfolio_id", "mandate_id", change.alias("change"), "n_old", "n_new",
                                             "last_end_old", "last_end_new")
