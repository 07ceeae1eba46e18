"""Analytics without a fixed answer, checked against brute force in plain
Python over the same rows, or against the error bounds they promise."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bailwatch.functions.dates import as_date
from bailwatch.functions.text import folded_text, name_key
from bailwatch.jobs import DEFAULT_AS_OF, analytics
from bailwatch.jobs.leases import model
from bailwatch.operators.components import connected_components
from bailwatch.plans import analytics as plan

LEASE_SCHEMA = ("portfolio_id string, row_no bigint, mandate_id string, tenant string, "
                "type_code string, end_date date")


def leases_of(spark, tables_dir):
    return model(spark, tables_dir).leases().collect()


# ------------------------------------------------------------ link groups

def brute_force_groups(leases):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for r in leases:
        node = (r.portfolio_id, r.row_no)
        parent.setdefault(node, node)
    for r in leases:
        node = (r.portfolio_id, r.row_no)
        keys = []
        if r.mandate_id is not None:
            keys.append(("m", r.portfolio_id, r.mandate_id))
        if r.tenant is not None:
            keys.append(("t", None, name_key(r.tenant)))
        for k in keys:
            if k in first_by_key:
                union(node, first_by_key[k])
            else:
                first_by_key[k] = node
    groups = {n: find(n) for n in parent}
    sizes = Counter(groups.values())
    return {(n[0], n[1], g[0], g[1], sizes[g]) for n, g in groups.items()}


def test_link_groups_match_brute_force(spark, small_tables):
    got = {tuple(r) for r in analytics.tenant_link_groups(spark, small_tables).collect()}
    assert got == brute_force_groups(leases_of(spark, small_tables))


def test_link_groups_odd_rows(spark, odd_tables):
    got = {tuple(r) for r in analytics.tenant_link_groups(spark, odd_tables).collect()}
    assert got == brute_force_groups(leases_of(spark, odd_tables))


def test_link_groups_follow_long_chains(spark):
    # a chain of 40 leases, each sharing a mandate with the one before and
    # a tenant with the one after, across two portfolios; tenants made up
    rows = []
    for i in range(40):
        pf = "P1" if i % 2 else "P0"
        mandate = f"m{i // 2}"
        rows.append((pf, i, mandate, f"T{(i + 1) // 2}", "1", dt.date(2030, 1, 1)))
    rows.append(("P0", 1000, None, None, "1", dt.date(2030, 1, 1)))
    rows.append(("P1", 1001, "solo", "  t0 ", "1", dt.date(2030, 1, 1)))
    leases = spark.createDataFrame(rows, LEASE_SCHEMA)
    got = {tuple(r) for r in analytics.lease_link_groups(leases).collect()}
    assert got == brute_force_groups(leases.collect())


def test_components_of_isolated_nodes(spark):
    nodes = spark.createDataFrame([(i,) for i in range(5)], "node int")
    members = spark.createDataFrame([(1, "a"), (3, "a")], "node int, key string")
    label = {r.node: r.label for r in connected_components(nodes, members).collect()}
    assert set(label) == {0, 1, 2, 3, 4}
    assert label[1] == label[3]
    assert len({label[0], label[1], label[2], label[4]}) == 4


# ------------------------------------------------------------ sketches

def test_approx_distinct_tenants_within_bounds(spark, small_tables):
    exact = defaultdict(set)
    portfolios = set()
    for r in leases_of(spark, small_tables):
        portfolios.add(r.portfolio_id)
        if r.tenant is not None:
            exact[r.portfolio_id].add(name_key(r.tenant))
    got = {r.portfolio_id: r.n_tenants
           for r in analytics.approx_distinct_tenants(spark, small_tables).collect()}
    assert set(got) == portfolios
    errors = []
    for p in portfolios:
        n = len(exact[p])
        if n == 0:
            assert got[p] == 0
            continue
        errors.append(abs(got[p] - n) / n)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_days_to_end_quantiles_rank_bounds(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    xs = defaultdict(list)
    for r in leases_of(spark, tables_dir):
        xs[r.portfolio_id].append((r.end_date - DEFAULT_AS_OF).days)
    got = analytics.approx_days_to_end_quantiles(spark, tables_dir).collect()
    assert {r.portfolio_id for r in got} == set(xs)
    for r in got:
        values = sorted(xs[r.portfolio_id])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            # some rank of v lies within 0.01 n of q n
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r.portfolio_id, q)


# ------------------------------------------------------------ sampling

def test_sample_is_reproducible_and_within_bounds(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    a = analytics.sampled_watchlist_audit(spark, tables_dir, fraction=0.05, seed=7)
    b = analytics.sampled_watchlist_audit(spark, tables_dir, fraction=0.05, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    watch = model(spark, tables_dir).watchlist(as_date(DEFAULT_AS_OF))
    watch_rows = Counter(map(tuple, watch.collect()))
    sample_rows = Counter(rows_a)
    assert all(watch_rows[r] >= c for r, c in sample_rows.items())
    per_portfolio = Counter(r[0] for r in watch_rows.elements())
    sampled = Counter(r[0] for r in rows_a)
    for p, n in per_portfolio.items():
        sd = math.sqrt(n * 0.05 * 0.95)
        assert abs(sampled[p] - 0.05 * n) <= 4 * sd + 1e-9, p
    other = analytics.sampled_watchlist_audit(spark, tables_dir, fraction=0.05, seed=8)
    assert sorted(map(tuple, other.collect()), key=str) != rows_a


def test_identical_rows_are_drawn_independently(spark):
    end = dt.date(2000, 1, 1)
    rows = [("P", i, "m", "4", "T", "addr", end) for i in range(4000)]
    joined = spark.createDataFrame(
        rows, "portfolio_id string, row_no bigint, mandate_id string, type_code string, "
              "tenant string, address string, end_date date")
    n = plan.sampled_watchlist(joined, as_date(DEFAULT_AS_OF), 0.5, 1).count()
    assert abs(n - 2000) <= 4 * math.sqrt(4000 * 0.25)


# ------------------------------------------------------------ names, imputation

def test_tenant_key_folds_case_spacing_and_accent_encoding():
    composed = "Société  Générale "
    decomposed = "SOCIÉTÉ GÉNÉRALE"
    assert name_key(composed) == name_key(decomposed) == "société générale"


def test_tenant_name_variants_hand_made(spark):
    # made-up tenant spellings
    rows = [("P", 1, "1", "Café Lune", "1", dt.date(2030, 1, 1)),
            ("P", 2, "2", "café  lune", "1", dt.date(2030, 1, 1)),
            ("Q", 3, "3", "Café Lune", "1", dt.date(2030, 1, 1)),
            ("Q", 4, "4", "Solo", "1", dt.date(2030, 1, 1)),
            ("Q", 5, "5", None, "1", dt.date(2030, 1, 1))]
    leases = spark.createDataFrame(rows, LEASE_SCHEMA)
    got = [tuple(r) for r in plan.tenant_name_variants(leases).collect()]
    assert got == [("café lune", 3, 3)]


def brute_force_suggestions(train, targets, keyf, prior=20.0):
    codes = Counter(r.type_code for r in train)
    total = sum(codes.values())
    shares = {c: n / total for c, n in codes.items()}
    top = min(shares, key=lambda c: (-shares[c], c))
    counts = defaultdict(Counter)
    for r in train:
        counts[keyf(r)][r.type_code] += 1
    out = {}
    for r in targets:
        c = counts.get(keyf(r))
        if not c:
            out[(r.portfolio_id, r.row_no)] = top
            continue
        n = sum(c.values())
        out[(r.portfolio_id, r.row_no)] = min(
            shares, key=lambda k: (-(c[k] + prior * shares[k]) / (n + prior), k))
    return out


def form_of(tenant):
    key = name_key(tenant) if tenant is not None else None
    return key.split(" ")[0] if key is not None else ""


@pytest.mark.parametrize("level", plan.LEVELS, ids=[name for name, _ in plan.LEVELS])
def test_imputation_level_matches_brute_force(spark, small_tables, level):
    name, keys = level
    leases = model(spark, small_tables).leases()
    known = leases.where(plan.is_known_code("type_code"))
    held = F.xxhash64("portfolio_id", "row_no") % 5 == 0
    train, test = known.where(~held), known.where(held)
    got = {(r.portfolio_id, r.row_no): r.suggested_code
           for r in plan.suggest_types(train, test, keys, name).collect()}
    fields = {"portfolio_id": lambda r: r.portfolio_id, "form": lambda r: form_of(r.tenant)}

    def keyf(r):
        return tuple(fields[k](r) for k in keys)

    assert got == brute_force_suggestions(train.collect(), test.collect(), keyf)


def test_imputation_held_out_accuracy_not_below_majority(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    leases = model(spark, tables_dir).leases()
    known = leases.where(plan.is_known_code("type_code"))
    held = F.xxhash64("portfolio_id", "row_no") % 5 == 0
    train, test = known.where(~held), known.where(held)
    name, keys = plan.choose_level(plan.with_form(train))
    got = {(r.portfolio_id, r.row_no): r.suggested_code
           for r in plan.suggest_types(train, test, keys, name).collect()}
    test_rows = test.collect()
    hits = sum(got[(r.portfolio_id, r.row_no)] == r.type_code for r in test_rows)
    majority = Counter(r.type_code for r in train.collect()).most_common(1)[0][0]
    baseline = sum(r.type_code == majority for r in test_rows)
    # the chosen level may differ from the majority rule by validation noise
    assert hits >= baseline - 3 * math.sqrt(len(test_rows) * 0.25)


def test_imputation_covers_every_unknown_code(spark, odd_tables):
    leases = model(spark, odd_tables).leases()
    unknown = leases.where(~plan.is_known_code("type_code")).count()
    out = analytics.lease_type_imputation(spark, odd_tables)
    assert out.count() == unknown
    assert out.where(F.col("suggested_code").isNotNull()
                     & ~plan.is_known_code("suggested_code")).count() == 0


def test_near_duplicate_addresses_hand_made(spark):
    # made-up addresses
    book = spark.createDataFrame(
        [("P", "1", "12 Rue de l'Église"), ("P", "2", "12 rue de l’Église"),
         ("Q", "9", "12  RUE DE L EGLISE"), ("Q", "3", "5 rue Haute"),
         ("R", "4", "5 rue Haute")],
        "portfolio_id string, mandate_id string, address string")
    got = {(r.portfolio_id, r.mandate_id, r.n_entries, r.n_spellings, r.n_portfolios)
           for r in plan.near_duplicate_addresses(book).collect()}
    assert got == {("P", "1", 3, 3, 2), ("P", "2", 3, 3, 2), ("Q", "9", 3, 3, 2)}


def test_folded_text(spark):
    # made-up spellings: composed and decomposed accents, a ligature, no letters, null
    given = ["12 Rue de l'Église", "12 RUE DE L’E\u0301GLISE", "Sacré-Cœur ", " - ", None]
    rows = spark.createDataFrame([(t,) for t in given], "t string").select(folded_text("t")).collect()
    assert [r[0] for r in rows] == ["12 rue de l eglise", "12 rue de l eglise", "sacre coeur", "", None]


def one_letter_out(word):
    return {word} | ({word[:i] + word[i + 1:] for i in range(len(word))} if len(word) >= 5 else set())


def one_letter_apart(a, b):
    a, b = a.split(" "), b.split(" ")
    differ = [(v, w) for v, w in zip(a, b) if v != w]
    return (len(a) == len(b) and len(differ) == 1 and all(w.isalpha() and len(w) >= 4 for w in differ[0])
            and bool(one_letter_out(differ[0][0]) & one_letter_out(differ[0][1])))


def test_addresses_with_typing_errors_equal_brute_force(spark):
    # made-up addresses of few letters, so that many are alike
    draw = random.Random(5)
    addresses = ["...", "--", None]
    for _ in range(250):
        words = ["".join(draw.choices("abc", k=draw.randint(3, 7))) for _ in range(draw.randint(1, 2))]
        addresses.append(" ".join([str(draw.randint(1, 2)), *words]))
    book = spark.createDataFrame([("P", str(i), a) for i, a in enumerate(addresses)],
                                 "portfolio_id string, mandate_id string, address string")
    spelled = sorted(set(addresses[3:]))
    group = {a: a for a in spelled}
    for i, a in enumerate(spelled):
        for b in spelled[i + 1:]:
            if one_letter_apart(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {x: low if g == high else g for x, g in group.items()}
    sizes, spellings = Counter(group[a] for a in addresses[3:]), Counter(group.values())
    want = {(str(i), group[a], sizes[group[a]]) for i, a in enumerate(addresses)
            if a in group and spellings[group[a]] > 1}
    assert 0 < len(want) < len(addresses)
    got = plan.near_duplicate_addresses(book).collect()
    assert {(r.mandate_id, r.place_key, r.n_entries) for r in got} == want
    assert len(got) == len(want)


def test_only_addresses_close_to_another_are_varied(spark):
    # made-up folded addresses
    places = {1: "12 rue tilleuls 69001 lyon", 2: "12 rue tileuls 69001 lyon", 3: "7 quai lavoir 75011 paris"}
    found = plan.words_in_doubt(spark.createDataFrame(list(places.items()), "spelling long, folded string")).collect()
    assert {(r.spelling, r.word) for r in found} == {(1, "tilleuls"), (2, "tileuls")}
