"""Persistent dimensions: merging a season's players and clubs into the
dimensions built from history, so issued ids never change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import text as tx
from touchline.functions.similarity import RAW
from touchline.operators.keys import dense_keys, extend_keys
from touchline.operators.matching import best_match
from touchline.operators.plan import materialize
from touchline.plans import history, live
from touchline.sources.tables import Feeds

MATCH_THRESHOLD = 90


def display_names(dim: DataFrame) -> DataFrame:
    """Add ``short`` and ``player_name``: the short name, or 'F. Lastname'
    where several players of a competition share it."""
    short = F.coalesce(F.col("web_name"), tx.last_word("full_name"))
    d = dim.withColumn("short", short)
    shared = d.groupBy("comp_id", "short").agg(F.count("*").alias("_n"))
    initial = F.concat(F.substring("full_name", 1, 1), F.lit(". "), tx.last_word("full_name"))
    return d.join(shared, ["comp_id", "short"], "left").withColumn(
        "player_name", F.when(F.col("_n") >= 2, initial).otherwise(F.col("short"))).drop("_n")


def best_dimension_match(batch: DataFrame, old: DataFrame, threshold: float = MATCH_THRESHOLD,
                         keep_below: bool = True) -> DataFrame:
    """Per batch element: best old player by raw token-set score of cleaned names.

    ``batch``: comp_id, element, full_name. ``old``: comp_id, player_id,
    full_name. Returns comp_id, element, full_name (cleaned), player_id,
    matched_name, score; id and name are null below ``threshold``.
    """
    q = batch.select("comp_id", "element", tx.clean_name("full_name").alias("full_name"))
    d = old.select("comp_id", "player_id", tx.clean_name("full_name").alias("dim_name"))
    best = best_match(q, "full_name", d, "dim_name", "player_id", ["comp_id"], threshold, RAW,
                      keep_below=keep_below)
    ok = F.col("_score") >= F.lit(float(threshold))
    return q.join(best, ["comp_id", "full_name"], "left").select(
        "comp_id", "element", "full_name",
        F.when(ok, F.col("_match_id")).alias("player_id"),
        F.when(ok, F.col("_match_name")).alias("matched_name"),
        F.col("_score").alias("score"))


def name_key(full_name) -> Column:
    """Cleaned name as a key; people without a name share one that no name equals."""
    return F.coalesce(tx.clean_name(full_name), F.lit("\0"))


def merge_players(old: DataFrame, batch: DataFrame, threshold: float = MATCH_THRESHOLD, nameless: bool = False):
    """Merge a batch of players into a persistent player dimension.

    ``old``: comp_id, player_id, full_name, web_name, photo_url.
    ``batch``: comp_id, element, full_name, web_name, photo.
    Returns ``(dimension, assignment)`` where ``assignment`` maps each batch
    name (comp_id, clean) to its player_id and the dimension has one row per
    id. Exact name matches claim ids first; the rest take their best fuzzy
    match when it reaches the threshold and the id is still free (highest
    score first, then the smaller element); everything else gets new ids
    after the group's maximum, in element order. Rows without a name get no id;
    with ``nameless`` they count as one person.
    """
    b = batch.withColumn("clean", name_key("full_name")).where(F.col("full_name").isNotNull() | F.lit(nameless))
    cut = b.groupBy("comp_id", "clean").agg(
        F.max(F.struct("element", "full_name", "web_name", "photo")).alias("_r"))
    cut = cut.select("comp_id", "clean", F.col("_r.element").alias("element"),
                     F.col("_r.full_name").alias("full_name"), F.col("_r.web_name").alias("web_name"),
                     F.col("_r.photo").alias("photo"))

    old_clean = old.select("comp_id", "player_id", name_key("full_name").alias("clean"))
    exact = old_clean.groupBy("comp_id", "clean").agg(F.min("player_id").alias("exact_id"))
    with_exact = cut.join(exact, ["comp_id", "clean"], "left")

    remaining = with_exact.where(F.col("exact_id").isNull())
    fuzzy = best_dimension_match(remaining.select("comp_id", "element", "full_name"),
                                 old.select("comp_id", "player_id", "full_name"), threshold, keep_below=False)
    taken = with_exact.where(F.col("exact_id").isNotNull()).select("comp_id", F.col("exact_id").alias("player_id"))
    fuzzy = fuzzy.where(F.col("player_id").isNotNull()).join(taken, ["comp_id", "player_id"], "left_anti")
    w = Window.partitionBy("comp_id", "player_id").orderBy(F.desc("score"), F.asc("element"))
    fuzzy = fuzzy.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "comp_id", "element", F.col("player_id").alias("fuzzy_id"))

    assigned = with_exact.join(fuzzy, ["comp_id", "element"], "left").withColumn(
        "player_id", F.coalesce("exact_id", "fuzzy_id"))
    assigned = materialize(assigned)
    matched = assigned.where(F.col("player_id").isNotNull())
    unmatched = extend_keys(assigned.where(F.col("player_id").isNull()).drop("player_id"),
                            old.select("comp_id", "player_id"), ["comp_id"], "player_id", ["element"])
    cols = ["comp_id", "clean", "element", "full_name", "web_name", "photo", "player_id"]
    final = matched.select(*cols).unionByName(unmatched.select(*cols))
    final = materialize(final)

    claimed = final.select("comp_id", "player_id")
    kept = old.join(claimed, ["comp_id", "player_id"], "left_anti").select(
        "comp_id", "player_id", "full_name", "web_name", "photo_url")
    fresh = final.select("comp_id", "player_id", "full_name", "web_name", F.col("photo").alias("photo_url"))
    dim = kept.unionByName(fresh)
    assignment = final.select("comp_id", "clean", "player_id")
    return dim, assignment


def _live_batch(feeds: Feeds) -> DataFrame:
    p = live.snapshot_players(feeds).where(F.col("element_type").between(1, 4))
    return p.select("comp_id", F.col("id").alias("element"), "full_name", "web_name", "photo")


def _merged_players(feeds: Feeds):
    def build():
        old = feeds.stored.get("player_dim")
        if old is None:
            old = history.history_player_dim(feeds)
        dim, assignment = merge_players(old, _live_batch(feeds), nameless=True)
        return materialize(display_names(dim)), assignment
    return feeds.once("merged_players", build)


def merge_player_dimension(feeds: Feeds) -> DataFrame:
    """The persistent player dimension after merging the live season's players."""
    dim, _ = _merged_players(feeds)
    return dim.select("comp_id", "player_id", "full_name", "web_name", "photo_url", "player_name")


def live_player_ids(feeds: Feeds) -> DataFrame:
    """``comp_id, clean, player_id`` for the live batch's cleaned names."""
    _, assignment = _merged_players(feeds)
    return assignment


def player_display_names(feeds: Feeds) -> DataFrame:
    """Short and display name of every player of the merged dimension."""
    dim, _ = _merged_players(feeds)
    return dim.select("comp_id", "player_id", "short", "player_name")


def best_player_match(feeds: Feeds) -> DataFrame:
    """Best historical player for each live player name (cutoff 90)."""
    batch = live.snapshot_players(feeds).where(F.col("element_type").between(1, 4)).select(
        "comp_id", F.col("id").alias("element"), "full_name")
    return best_dimension_match(batch, history.history_player_dim(feeds))


def merge_team_dimension(feeds: Feeds) -> DataFrame:
    """Clubs new in the live season appended after the highest existing id."""
    def build():
        old = feeds.stored.get("team_dim")
        if old is None:
            old = history.history_team_dim(feeds)
        batch = live.snapshot_teams(feeds)
        new = batch.join(old.select("comp_id", F.col("team").alias("name")), ["comp_id", "name"], "left_anti")
        keyed = extend_keys(new, old.select("comp_id", F.col("team_id")), ["comp_id"], "team_id", ["id"])
        fresh = keyed.select("comp_id", "team_id", F.col("name").alias("team"), "code")
        return materialize(old.unionByName(fresh))
    return feeds.once("merged_teams", build)


def short_name_frequency(feeds: Feeds) -> DataFrame:
    """Number of live players per short name and competition."""
    p = live.snapshot_players(feeds).where(F.col("element_type").between(1, 4))
    short = F.coalesce(F.col("web_name"), tx.last_word("full_name"))
    return p.groupBy("comp_id", short.alias("short")).agg(F.count("*").alias("players"))


def persistent_ids_by_season(feeds: Feeds) -> DataFrame:
    """Replay the seasons in order, merging each season's players into the
    dimension; every issued id is kept with the season that issued it."""
    ap = feeds.archive_players.dropDuplicates(["comp_id", "season", "id"])
    # one value per season
    seasons = [r[0] for r in ap.select("season").distinct().orderBy("season").collect() if r[0] < feeds.live_season]
    first = ap.where(F.col("season") == seasons[0]).select(
        "comp_id", tx.full_name("first_name", "second_name").alias("full_name")).where("full_name IS NOT NULL")
    keyed = dense_keys(first, ["comp_id"], "full_name", "player_id")
    dim = keyed.select("comp_id", "player_id", "full_name", F.lit(None).cast("string").alias("web_name"),
                       F.lit(None).cast("string").alias("photo_url"),
                       F.lit(seasons[0]).alias("first_season"))
    dim = materialize(dim)
    batches = []
    for season in seasons[1:]:
        s = ap.where((F.col("season") == season) & F.col("element_type").between(1, 4))
        batches.append((season, s.select("comp_id", F.col("id").alias("element"),
                                          tx.full_name("first_name", "second_name").alias("full_name"),
                                          "web_name", F.lit(None).cast("string").alias("photo"))))
    batches.append((feeds.live_season, _live_batch(feeds)))
    for season, batch in batches:
        issued = dim.select("comp_id", "player_id", "first_season")
        merged, _ = merge_players(dim.drop("first_season"), batch)
        dim = materialize(
            merged.join(issued, ["comp_id", "player_id"], "left")
            .withColumn("first_season", F.coalesce("first_season", F.lit(season))), reliable=True)
    return dim.select("comp_id", "player_id", "full_name", "first_season")
