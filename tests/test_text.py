"""The built-in name key agrees with the Python one on Latin-1 text, and
the mixed keying gives the Python key on every row."""

from hypothesis import given, settings
from hypothesis import strategies as st

from bailwatch.functions.text import latin1_name_key, name_key, with_name_key

LATIN1 = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=255), max_size=30)
ANY = st.text(max_size=30)


@settings(max_examples=5, deadline=None)
@given(st.lists(LATIN1, min_size=1, max_size=200))
def test_latin1_key_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(latin1_name_key("t").alias("k")).collect()]
    assert got == [name_key(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(LATIN1, ANY, st.none()), min_size=1, max_size=200))
def test_mixed_key_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.k for r in with_name_key(df, "t", "k").collect()}
    assert got == {i: name_key(t) for i, t in enumerate(texts)}


def test_decomposed_and_composed_accents_share_a_key(spark):
    # made-up tenant names: one with a decomposed accent, one composed
    df = spark.createDataFrame([(1, "Crédit  Rural "), (2, "CRÉDIT RURAL")],
                               "i int, t string")
    keys = {r.k for r in with_name_key(df, "t", "k").collect()}
    assert keys == {"crédit rural"}
