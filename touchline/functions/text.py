"""Column expressions for names, labels and lenient parsing.

Everything here is a native Spark expression (JVM-side, inside whole-stage
codegen) except :func:`fold_accents`, which needs Unicode decomposition and
runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Abbreviated club-name endings used by older feeds, and their full form.
CLUB_SUFFIXES = {
    "Utd": "United",
    "Ath.": "Athletic",
    "Wdrs": "Wanderers",
    "Rvrs": "Rovers",
    "Alb.": "Albion",
}

# Position codes of the game: goalkeepers are GK in early seasons, GKP later.
POSITION_IDS = {"GK": 1, "GKP": 1, "DEF": 2, "MID": 3, "FWD": 4}
POSITION_NAMES = {1: "GK", 2: "DEF", 3: "MID", 4: "FWD"}
# Long position names of the detail feed.
DETAIL_POSITION_IDS = {"Goalkeeper": 1, "Defender": 2, "Midfielder": 3, "Forward": 4}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove outer white space, Unicode spaces included (``trim`` only drops ' ')."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_name(c) -> Column:
    """Strip outer white space, then turn hyphens into spaces."""
    return F.translate(strip_ws(c), "-", " ")


def full_name(first, second) -> Column:
    """``first second``; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(second))


def club_name(c) -> Column:
    """Trimmed club name with an abbreviated final word written out."""
    out = strip_ws(c)
    for short, full in CLUB_SUFFIXES.items():
        out = F.regexp_replace(out, r"(^|\s)" + short.replace(".", r"\.") + "$", "$1" + full)
    return out


def recode(c, mapping: dict, keep_unknown: bool = False) -> Column:
    """Map values through a literal dictionary; unknown values become null,
    or stay as they are with ``keep_unknown``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    looked = F.try_element_at(m, _col(c))
    return F.coalesce(looked, _col(c)) if keep_unknown else looked


def last_word(c) -> Column:
    """Last space-separated word."""
    return F.try_element_at(F.split(_col(c), " "), F.lit(-1))


def first_token(c, sep: str = ",") -> Column:
    """First ``sep``-separated token, trimmed."""
    return strip_ws(F.split(_col(c), sep).getItem(0))


def to_long(c) -> Column:
    """Lenient integer cast through double; junk becomes null."""
    return to_double(c).try_cast("bigint")


def to_double(c) -> Column:
    """Lenient decimal cast; junk and NaN become null."""
    d = _col(c).try_cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def is_true_text(c) -> Column:
    """Finished flag as the detail loader reads it: trimmed, lower-cased text equals 'true'."""
    return F.coalesce(F.lower(strip_ws(_col(c).cast("string"))) == F.lit("true"), F.lit(False))


def parse_score(c) -> tuple[Column, Column]:
    """Home and away goals from text like '2–1': two digit runs split by non-digits."""
    pat = r"(\d+)\D+(\d+)"
    ok = _col(c).rlike(pat)
    home = F.when(ok, F.regexp_extract(_col(c), pat, 1).cast("bigint"))
    away = F.when(ok, F.regexp_extract(_col(c), pat, 2).cast("bigint"))
    return home, away


def season_start(season) -> Column:
    """Start year of a season label such as '2025-26'."""
    return F.substring(_col(season), 1, 4).cast("bigint")


def season_label(year) -> Column:
    """'2025-26' from 2025."""
    y = _col(year).cast("bigint")
    return F.concat(y.cast("string"), F.lit("-"), F.lpad(F.pmod(y + 1, F.lit(100)).cast("string"), 2, "0"))


def period_key(year, gw) -> Column:
    """Gameweek key: start year * 100 + gameweek (2025, 7 gives 202507)."""
    return _col(year) * 100 + _col(gw)


def match_key(year, home_id, away_id) -> Column:
    """Match key: start year * 10000 + home id * 100 + away id; null when a
    team is unknown. Ids above 99 would make keys ambiguous and fail."""
    h, a = _col(home_id), _col(away_id)
    guard = F.when((h > 99) | (a > 99), F.raise_error(F.lit("team id above 99 cannot form a match key")))
    return F.coalesce(guard.cast("bigint"), _col(year) * 10000 + h * 100 + a)


def gameweek_label(gw) -> Column:
    """'Gameweek 7' from 7."""
    return F.concat(F.lit("Gameweek "), _col(gw).cast("string"))


def match_result(home_goals, away_goals) -> Column:
    """H, D or A; null when a score is null."""
    h, a = _col(home_goals), _col(away_goals)
    return F.when(h > a, "H").when(h == a, "D").when(h < a, "A")


def playing_interval(minutes) -> tuple[Column, Column]:
    """Sixty-minute starter rule: (0, m) from 60 minutes, else (max(90 - m, 0), 90)."""
    m = F.coalesce(_col(minutes), F.lit(0)).cast("bigint")
    start = F.when(m >= 60, F.lit(0).cast("bigint")).otherwise(F.greatest(F.lit(90) - m, F.lit(0)).cast("bigint"))
    finish = F.when(m >= 60, m).otherwise(F.lit(90).cast("bigint"))
    return start, finish


def _fold(text):
    if text is None:
        return None
    return unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold)


def fold_accents(c) -> Column:
    """Unicode canonical decomposition, then every non-ASCII character
    deleted: 'Traoré' gives 'Traore', 'Ødegaard' gives 'degaard'."""
    return _fold_udf(_col(c))


def season_of_date(date, style: str = "short") -> Column:
    """Season of a date; a season starts in August. ``short`` gives
    '2025-26', ``long`` gives '2025-2026'."""
    d = _col(date)
    start = F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1).cast("bigint")
    if style == "long":
        return F.concat(start.cast("string"), F.lit("-"), (start + 1).cast("string"))
    return season_label(start)
