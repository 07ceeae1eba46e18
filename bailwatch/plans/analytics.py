"""Portfolio and tenant analytics built on the rebuilt leases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bailwatch.functions.leases import (AS_WRITTEN, decode_lease_type,
                                        is_known_code, lease_type, on_watchlist)
from bailwatch.functions.text import folded_text, with_name_key
from bailwatch.operators.components import smallest_reachable
from bailwatch.operators.ordering import top_k
from bailwatch.session import checkpoint_root, store

# Size of the distinct-count sketch: 4,096 registers keep 95% of estimates
# within about 3%; small counts are exact.
DISTINCT_LOG2_REGISTERS = 12
# Rank accuracy of approximate percentiles: within n / 10000 of the target.
PERCENTILE_ACCURACY = 10000


def lease_type_mix(leases: DataFrame, as_of: Column) -> DataFrame:
    """Leases per portfolio and decoded type, and how many still run."""
    typed = leases.withColumn("lease_type", lease_type("type_code", AS_WRITTEN))
    return typed.groupBy("portfolio_id", "lease_type").agg(
        F.count(F.lit(1)).alias("n_leases"),
        F.count_if(F.col("end_date") >= as_of).alias("n_running"))


def top_portfolios_by_watchlist(watchlist: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` portfolios with the largest watchlists, ranked."""
    sizes = watchlist.groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("n_watch"))
    return top_k(sizes, k, [F.col("n_watch").desc(), F.col("portfolio_id").asc()]).select(
        "portfolio_id", "n_watch", "rank")


def with_tenant_key(leases: DataFrame) -> DataFrame:
    """Leases naming a tenant, with its ``tenant_key``."""
    return with_name_key(leases.where(F.col("tenant").isNotNull()), "tenant", "tenant_key")


def watch_flags(leases: DataFrame, book: DataFrame, as_of: Column) -> DataFrame:
    """Leases flagged ``on_watch`` when they are on the watchlist: joined to
    an address and past their notice date."""
    keys = book.select("portfolio_id", "mandate_id", F.lit(True).alias("_has_address"))
    flagged = leases.join(keys, ["portfolio_id", "mandate_id"], "left")
    on_watch = (F.coalesce(F.col("_has_address"), F.lit(False))
                & on_watchlist("type_code", "end_date", as_of))
    return flagged.withColumn("on_watch", on_watch).drop("_has_address")


def tenant_exposure(leases: DataFrame, book: DataFrame, as_of: Column) -> DataFrame:
    """Per tenant key across portfolios: leases, portfolios, watchlist rows
    and the first spelling."""
    keyed = with_tenant_key(watch_flags(leases, book, as_of))
    return keyed.groupBy("tenant_key").agg(
        F.count(F.lit(1)).alias("n_leases"),
        F.countDistinct("portfolio_id").alias("n_portfolios"),
        F.count_if("on_watch").alias("n_watch"),
        F.min("tenant").alias("first_spelling"))


def tenant_name_variants(leases: DataFrame) -> DataFrame:
    """Tenant keys written in two or more raw spellings."""
    keyed = with_tenant_key(leases)
    return (keyed.groupBy("tenant_key")
            .agg(F.countDistinct("tenant").alias("n_spellings"), F.count(F.lit(1)).alias("n_leases"))
            .where(F.col("n_spellings") >= 2))


def approx_distinct_tenants(leases: DataFrame, log2_registers: int = DISTINCT_LOG2_REGISTERS) -> DataFrame:
    """Estimated distinct tenant keys per portfolio (HyperLogLog sketch, exact
    while small and merged map-side, so a large portfolio costs one small
    sketch per task)."""
    keyed = with_name_key(leases.select("portfolio_id", "tenant"), "tenant", "_key")
    return keyed.groupBy("portfolio_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("_key", log2_registers)), F.lit(0).cast("bigint")).alias("n_tenants"))


def approx_days_to_end_quantiles(leases: DataFrame, as_of: Column,
                                 accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per portfolio: lease count and approximate median and 90th
    percentile of days from ``as_of`` to lease end."""
    x = F.datediff("end_date", as_of)
    return leases.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(x, 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx(x, 0.9, accuracy).cast("int").alias("p90"))


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """A deterministic uniform number in [0, 1) from a seed and columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def sampled_watchlist(joined: DataFrame, as_of: Column, fraction: float = 0.01,
                      seed: int = 42) -> DataFrame:
    """Each watchlist lease kept with probability ``fraction``.

    The draw hashes the seed with the lease's own sheet position, so a run
    gives the same sample whatever the partitioning or a retried task, and
    identical leases are drawn independently.
    """
    watch = joined.where(on_watchlist("type_code", "end_date", as_of))
    kept = watch.where(hash_uniform(seed, "portfolio_id", "row_no") < F.lit(fraction))
    return kept.select("portfolio_id", "mandate_id", lease_type("type_code", AS_WRITTEN)
                       .alias("lease_type"), "tenant", "address", "end_date")


# --------------------------------------------------------------- imputation

# Prior strength of the smoothed code shares: a level's own counts outweigh
# the overall shares once it holds more than this many coded leases.
PRIOR_STRENGTH = 20.0
# Share of the coded leases held out to choose the level.
VALIDATION_SHARE = 0.2

# Candidate levels, most general first: name and grouping columns.
LEVELS = (("all leases", ()), ("legal form", ("form",)), ("portfolio", ("portfolio_id",)),
          ("portfolio and legal form", ("portfolio_id", "form")))


def with_form(leases: DataFrame) -> DataFrame:
    """Leases with ``form``: the first word of the tenant's key (SCI, SARL,
    M., Mme, ...), a proxy for the kind of party; empty without a tenant."""
    keyed = with_name_key(leases, "tenant", "_key")
    form = F.coalesce(F.split(F.col("_key"), " ").getItem(0), F.lit(""))
    return keyed.withColumn("form", form).drop("_key")


def _code_order(code: Column) -> Column:
    """Tie-break between equally likely codes: the smallest code wins."""
    return -F.ascii(code)


def overall_shares(train: DataFrame) -> DataFrame:
    """``(type_code, share)`` over all coded leases: at most one row per
    known code (18), so it is safe to broadcast."""
    counts = (train.where(is_known_code("type_code"))
              .groupBy("type_code").agg(F.count(F.lit(1)).alias("_n")))
    return counts.select("type_code", (F.col("_n") / F.sum("_n").over(Window.partitionBy()))
                         .alias("share"))


def top_code(shares: DataFrame) -> tuple[str | None, float]:
    """The overall most common code and its share (one row to the driver)."""
    row = shares.select(F.max_by("type_code", F.struct("share", _code_order(F.col("type_code"))))
                        .alias("code"), F.max("share").alias("share")).first()
    return row["code"], float(row["share"] or 0.0)


def level_best(train: DataFrame, shares: DataFrame, keys: tuple[str, ...],
               top: tuple[str | None, float], prior: float = PRIOR_STRENGTH) -> DataFrame:
    """Per key of a level: the code with the largest smoothed share
    ``(n_code + prior * share) / (n + prior)`` and that share.

    A code the key never saw scores ``prior * share / (n + prior)``, highest
    for the overall top code, so the candidates are the key's own codes
    plus that one.
    """
    top_code_, top_share = top
    counts = train.groupBy(*keys, "type_code").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    scored = (counts.join(F.broadcast(shares), "type_code")
              .join(totals, list(keys))
              .withColumn("_score", (F.col("_n") + F.lit(prior) * F.col("share"))
                          / (F.col("_total") + F.lit(prior))))
    best = scored.groupBy(*keys).agg(
        F.max_by(F.struct("type_code", "_score"),
                 F.struct("_score", _code_order(F.col("type_code")))).alias("_b"),
        F.first("_total").alias("_total"))
    unseen = F.lit(prior * top_share) / (F.col("_total") + F.lit(prior))
    take_top = (unseen > F.col("_b._score")) | (
        (unseen == F.col("_b._score")) & (F.lit(top_code_) < F.col("_b.type_code")))
    return best.select(*keys,
                       F.when(take_top, F.lit(top_code_)).otherwise(F.col("_b.type_code"))
                       .alias("code"),
                       F.when(take_top, unseen).otherwise(F.col("_b._score")).alias("confidence"))


def apply_level(targets: DataFrame, train: DataFrame, shares: DataFrame,
                keys: tuple[str, ...]) -> DataFrame:
    """``targets`` with the ``code`` and ``confidence`` of one level; a key
    the training leases never saw gets the overall top code."""
    top = top_code(shares)
    if keys:
        best = level_best(train, shares, keys, top)
        # one row per key on the right; a hot key on the left is split by
        # adaptive execution's skew-join handling
        out = targets.join(best, list(keys), "left")
    else:
        out = targets.withColumn("code", F.lit(None).cast("string")).withColumn(
            "confidence", F.lit(None).cast("double"))
    return (out.withColumn("code", F.coalesce(F.col("code"), F.lit(top[0])))
            .withColumn("confidence", F.coalesce(F.col("confidence"), F.lit(top[1]))))


def choose_level(known: DataFrame, share: float = VALIDATION_SHARE) -> tuple[str, tuple[str, ...]]:
    """The level whose suggestions are right most often on coded leases held
    out by a hash of their position; ties go to the more general level. One
    small aggregate per level reaches the driver."""
    held = hash_uniform(17, "portfolio_id", "row_no") < F.lit(share)
    train, valid = known.where(~held), known.where(held)
    shares = overall_shares(train)
    scores = []
    for name, keys in LEVELS:
        scored = apply_level(valid, train, shares, keys)
        hits = scored.agg(F.count_if(F.col("code") == F.col("type_code")).alias("hits")).first()
        scores.append((hits["hits"] or 0, name, keys))
    best = max(scores, key=lambda s: s[0])
    return best[1], best[2]


def impute_lease_types(leases: DataFrame) -> DataFrame:
    """Suggest a code for leases whose code is missing or unknown.

    Learned from leases with known codes: each candidate level (all leases,
    legal form, portfolio, portfolio and legal form) predicts the code with
    the highest smoothed share at the lease's key; the level that is right
    most often on held-out coded leases is refitted on all coded leases and
    applied. ``confidence`` is the smoothed share of the suggested code.
    """
    # several passes read the coded leases: materialise them once
    checkpoint_root(leases.sparkSession)
    coded = with_form(leases).checkpoint(eager=True)
    known = coded.where(is_known_code("type_code"))
    unknown = coded.where(~is_known_code("type_code"))
    name, keys = choose_level(known)
    return suggest_types(known, unknown, keys, name)


def suggest_types(train: DataFrame, targets: DataFrame, keys: tuple[str, ...] = ("form",),
                  basis: str = "legal form") -> DataFrame:
    """Suggested codes for ``targets`` from the coded leases of ``train`` at
    one level (see :func:`impute_lease_types`)."""
    train, targets = (df if "form" in df.columns else with_form(df) for df in (train, targets))
    out = apply_level(targets, train, overall_shares(train), keys)
    return out.select("portfolio_id", "row_no", "mandate_id", "tenant", "type_code",
                      F.col("code").alias("suggested_code"),
                      decode_lease_type(F.col("code")).alias("suggested_type"),
                      F.col("confidence").cast("double").alias("confidence"),
                      F.lit(basis).alias("basis"))


# --------------------------------------------------------------- addresses

# A word must be as long for a letter in it to count as a typing error; shorter
# ones tell places apart (bat A, bat B).
TYPO_WORD_LETTERS = 5


def varied_words(place: Column) -> Column:
    """The words of a folded address in which a letter may be wrong, each with a
    hash of its position and all the other words (``rest``). Numbers are never
    varied."""
    words = F.split(place, " ")
    each = F.transform(words, lambda word, i: F.struct(
        word.alias("word"),
        F.xxhash64(i, F.concat_ws(" ", F.slice(words, F.lit(1), i)),
                   F.concat_ws(" ", F.slice(words, i + 2, F.size(words)))).alias("rest")))
    return F.filter(each, lambda x: x["word"].rlike(rf"^\p{{L}}{{{TYPO_WORD_LETTERS - 1},}}$"))


def one_letter_apart(word: Column, rest: Column) -> Column:
    """Hashes that two folded addresses share when they differ in this word
    only, and there by a letter missing, added, wrong or moved.

    Each hash stands for the address with the word given without one of its
    letters, or whole, to meet a word with one letter more.
    """
    n = F.length(word)
    left_out = F.sequence(F.lit(0), F.when(n >= TYPO_WORD_LETTERS, n).otherwise(0))
    return F.array_distinct(F.transform(left_out, lambda i: F.xxhash64(rest, F.concat(
        F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))))


def words_in_doubt(spellings: DataFrame) -> DataFrame:
    """``(spelling, word, rest)`` for the words of ``spellings`` (``spelling,
    folded``) in whose place another address has another word and agrees in all
    others. Most addresses have none, and only these words need variants."""
    words = spellings.select("spelling", F.inline(varied_words(F.col("folded"))))
    return words.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("rest"))).where("_n > 1").drop("_n")


def near_duplicate_addresses(book: DataFrame) -> DataFrame:
    """Address-book entries that spell one place in several ways, within or
    across portfolios; one row per entry with the size of its group.

    Spellings agree when they differ in accents, case, punctuation and spacing
    only, or by one letter (see :func:`one_letter_apart`); chains of such
    spellings form one group, named by its smallest folded spelling. No pairs
    of entries are formed: only distinct spellings are linked, through hashes
    that few can share. Addresses without a letter or digit name no place.
    """
    entries = store(book.select("portfolio_id", "mandate_id", "address", folded_text("address").alias("folded"))
                    .where("folded != ''").withColumn("spelling", F.xxhash64("folded")), "address_spellings")
    close = words_in_doubt(entries.select("spelling", "folded").distinct())
    shared = (close.select("spelling", F.explode(one_letter_apart(F.col("word"), F.col("rest"))).alias("variant"))
              .groupBy("variant").agg(F.collect_set("spelling").alias("alike")).where(F.size("alike") > 1))
    linked = smallest_reachable(shared.select(F.explode("alike").alias("a"), F.array_min("alike").alias("b")))
    every = (entries.join(linked, F.col("spelling") == F.col("a"), "left")
             .withColumn("place", F.coalesce("b", "spelling")).drop("a", "b", "spelling"))
    # few places are spelled in several ways: the entries of the others go no further
    written = F.xxhash64("address")
    several = every.groupBy("place").agg(F.min(written).alias("_low"), F.max(written).alias("_high")).where("_low < _high")
    placed = store(every.join(several.select("place"), "place", "left_semi"), "address_places")
    groups = (placed.groupBy("place")
              .agg(F.min("folded").alias("place_key"), F.count(F.lit(1)).alias("n_entries"),
                   F.countDistinct("address").alias("n_spellings"),
                   F.countDistinct("portfolio_id").alias("n_portfolios"))
              .where(F.col("n_spellings") >= 2))
    return (placed.join(groups, "place")
            .select("place_key", "portfolio_id", "mandate_id", "address", "n_entries",
                    "n_spellings", "n_portfolios"))
