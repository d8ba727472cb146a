"""Column expressions."""

from pyspark.sql import functions as F

from touchline.functions import text as tx


def _one(spark, col, value, schema="x STRING"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).collect()[0].r


def test_names(spark):
    # made-up player and club names
    assert _one(spark, tx.clean_name("x"), "  Jean-Luc  ") == "Jean Luc"
    assert _one(spark, tx.full_name(F.col("x"), F.lit(None).cast("string")), "A") is None
    assert _one(spark, tx.club_name("x"), " Zégasa Utd ") == "Zégasa United"
    assert _one(spark, tx.club_name("x"), "Jofe Alb.") == "Jofe Albion"
    assert _one(spark, tx.club_name("x"), "Utdland Town") == "Utdland Town"
    assert _one(spark, tx.fold_accents(F.col("x")), "Ødegaard Traoré") == "degaard Traore"


def test_parsing(spark):
    h, a = tx.parse_score("x")
    assert _one(spark, F.struct(h, a), "4–2") == (4, 2)
    assert _one(spark, F.struct(h, a), "1-0") == (1, 0)
    assert _one(spark, F.struct(h, a), "") == (None, None)
    assert _one(spark, F.struct(h, a), None) == (None, None)
    assert _one(spark, tx.to_long("x"), "12") == 12
    assert _one(spark, tx.to_long("x"), "abc") is None
    for text, want in [("True", True), (" TRUE ", True), ("true", True), ("1", False), ("yes", False),
                       ("False", False), (None, False)]:
        assert _one(spark, tx.is_true_text("x"), text) is want


def test_keys_and_labels(spark):
    assert _one(spark, tx.season_label("x"), 2025, "x BIGINT") == "2025-26"
    assert _one(spark, tx.season_label("x"), 1999, "x BIGINT") == "1999-00"
    assert _one(spark, tx.match_key(F.lit(2025), F.lit(1), F.col("x")), 28, "x BIGINT") == 20250128
    assert _one(spark, tx.match_key(F.lit(2025), F.lit(1), F.col("x")), None, "x BIGINT") is None
    assert _one(spark, tx.period_key(F.lit(2025), F.col("x")), 7, "x BIGINT") == 202507
    assert _one(spark, tx.match_result(F.lit(1), F.col("x")), 1, "x BIGINT") == "D"
    assert _one(spark, tx.match_result(F.lit(1), F.col("x")), None, "x BIGINT") is None


def test_playing_interval(spark):
    s, f = tx.playing_interval("x")
    for m, want in [(90, (0, 90)), (60, (0, 60)), (59, (31, 90)), (None, (90, 90)), (120, (0, 120))]:
        assert _one(spark, F.struct(s, f), m, "x BIGINT") == want


def test_season_of_date(spark):
    import datetime

    d = datetime.date(2025, 8, 1)
    assert _one(spark, tx.season_of_date("x"), d, "x DATE") == "2025-26"
    assert _one(spark, tx.season_of_date("x", "long"), datetime.date(2026, 7, 31), "x DATE") == "2025-2026"
