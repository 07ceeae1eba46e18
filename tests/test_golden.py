"""Hand-written sheets of one portfolio covering both notice boundaries,
the 'nan' erasure, the lost-key fill, the borrowed tenant and the
commercial alert. All names and addresses are made up for the test."""

import datetime as dt

import pytest

from bailwatch.functions.dates import as_date
from bailwatch.plans.leases import LeaseModel
from bailwatch.sources.sheets import ADDRESS_SCHEMA, REGISTER_SCHEMA

AS_OF = dt.date(2024, 6, 15)
P = "Agence Été"

ADDRESS_ROWS = [
    (1, None, "Liste des adresses"),
    (2, "Indicatif", "Entré le"),
    (3, "101", "12 rue des Lilas"),
    (4, None, "75011 Paris"),
    (5, "102", "3 place du Marché"),
    (6, None, "Bât. A & B <cour>"),
    (7, "103", "8 quai Sud"),
    (8, "104", "5 rue Haute"),
    (9, "105", "9 allée Verte"),
    (10, "106", "2 rue Basse"),
    (11, "107", "4 rue Ernest Renan"),
    (12, None, "69003 Lyon"),
    (13, "108", "7 cours Neuf"),
    (14, "109", "1 impasse Est"),
    (15, "110", "6 rue Ouest"),
    (16, None, None),
]

REGISTER_ROWS = [
    (1, "Mandat", None, None, None),
    (2, "101", None, "B", "13/02/2025"),
    (3, None, "Tenant A", None, None),
    (4, "102", "Tenant B", "3", "15/06/2024"),
    (5, "103", "Tenant C", "4", "15/12/2021"),
    (6, "104", "Tenant D", "4", "16/12/2021"),
    (7, "105", "Tenant E", "C", "14/02/2025"),
    (8, "106", None, "Z", "1/3/2020"),
    (9, "107", "Tenant G", "0", "01/01/2024"),
    (10, "108", "Tenant H", "4", "15/06/2024"),
    (11, "109", "Tenant I", None, "01/05/2024"),
    (12, "110", "Tenant J", "G", None),
    (13, "111", "Tenant K", "G", "01/01/2024"),
    (14, "101", None, "F", "01/01/2023"),
]

LILAS = "12 rue des Lilas 75011 Paris"
MARCHE = "3 place du Marché Bât. A & B <cour>"

WATCH_AS_WRITTEN = {
    ("101", "B Bail Loi 06.07.89 3 ans", "Tenant A", LILAS, dt.date(2025, 2, 13)),
    ("102", "3 Meublé", "Tenant B", MARCHE, dt.date(2024, 6, 15)),
    ("109", "nan", "Tenant I", "1 impasse Est", dt.date(2024, 5, 1)),
    ("101", "F Bail SRU", None, LILAS, dt.date(2023, 1, 1)),
    ("103", "4 Commercial", "Tenant C", "8 quai Sud", dt.date(2021, 12, 15)),
    ("106", "Z", "Tenant G", "2 rue Basse 69003 Lyon", dt.date(2020, 3, 1)),
}

WATCH_INTENDED = {
    ("101", "B Bail Loi 06.07.89 3 ans", "Tenant A", LILAS, dt.date(2025, 2, 13)),
    ("102", "3 Meublé", "Tenant B", MARCHE, dt.date(2024, 6, 15)),
    ("109", None, "Tenant I", "1 impasse Est", dt.date(2024, 5, 1)),
    ("107", "0 Code Civil ICC", "Tenant G", "4 rue Ernest Renan 69003 Lyon", dt.date(2024, 1, 1)),
    ("101", "F Bail SRU", None, LILAS, dt.date(2023, 1, 1)),
    ("103", "4 Commercial", "Tenant C", "8 quai Sud", dt.date(2021, 12, 15)),
    ("106", "Z", "Tenant G", "2 rue Basse", dt.date(2020, 3, 1)),
}


def golden_model(spark, preset, shuffled=False):
    address = spark.createDataFrame([(P, *r) for r in ADDRESS_ROWS], ADDRESS_SCHEMA)
    register = spark.createDataFrame([(P, *r) for r in REGISTER_ROWS], REGISTER_SCHEMA)
    if shuffled:
        # reversed storage order plus a late second copy of some rows
        address = address.unionByName(address.where("row_no % 3 = 0")).repartition(5)
        register = register.unionByName(register.where("row_no % 2 = 0")).repartition(5)
    return LeaseModel(address, register, preset)


def rows(df):
    return {tuple(r[c] for c in ("mandate_id", "lease_type", "tenant", "address", "end_date"))
            for r in df.collect()}


@pytest.mark.parametrize("shuffled", [False, True])
def test_watchlist_as_written(spark, shuffled):
    m = golden_model(spark, "as_written", shuffled)
    assert rows(m.watchlist(as_date(AS_OF))) == WATCH_AS_WRITTEN


@pytest.mark.parametrize("shuffled", [False, True])
def test_watchlist_intended(spark, shuffled):
    m = golden_model(spark, "intended", shuffled)
    assert rows(m.watchlist(as_date(AS_OF))) == WATCH_INTENDED


def test_due_today_as_written_has_no_commercial_lease(spark):
    due = golden_model(spark, "as_written").due(as_date(AS_OF))
    assert sorted(r.mandate_id for r in due.collect()) == ["101", "102"]


def test_due_today_intended_alerts_commercial_leases(spark):
    due = golden_model(spark, "intended").due(as_date(AS_OF))
    assert sorted(r.mandate_id for r in due.collect()) == ["101", "102", "103", "108"]


def test_watchlist_only_grows(spark):
    m = golden_model(spark, "as_written")
    days = [AS_OF - dt.timedelta(days=400), AS_OF, AS_OF + dt.timedelta(days=900)]
    sizes = [m.watchlist(as_date(d)).count() for d in days]
    assert sizes == sorted(sizes)


def test_bad_date_rejects_the_portfolio(spark):
    register = spark.createDataFrame(
        [(P, *r) for r in REGISTER_ROWS] + [(P, 15, "112", "Tenant L", "1", "31/02/2021")],
        REGISTER_SCHEMA)
    address = spark.createDataFrame([(P, *r) for r in ADDRESS_ROWS], ADDRESS_SCHEMA)
    m = LeaseModel(address, register, "as_written")
    assert m.leases().count() == 0
    (bad,) = m.rejected().collect()
    assert (bad.portfolio_id, bad.first_row_no, bad.bad_value) == (P, 15, "31/02/2021")
