"""Persistent player and club dimensions."""

from touchline.plans.dimensions import display_names, merge_players

OLD = [(1, 1, "Ana Lopes", "Lopes", None), (1, 2, "Bruno Vidal", "Vidal", None),
       (1, 3, "Carla Mendes", "Mendes", None)]


def _frames(spark, batch):
    old = spark.createDataFrame(OLD, "comp_id BIGINT, player_id BIGINT, full_name STRING, web_name STRING, "
                                     "photo_url STRING")
    b = spark.createDataFrame(batch, "comp_id BIGINT, element BIGINT, full_name STRING, web_name STRING, "
                                     "photo STRING")
    return old, b


def test_exact_fuzzy_and_new_ids(spark):
    # made-up live players: one exact, one near spelling, two newcomers
    batch = [(1, 10, "Ana Lopes", "A. Lopes", "10.jpg"), (1, 11, "Bruno Vidall", "Vidall", "11.jpg"),
             (1, 13, "Zed Newman", "Newman", None), (1, 12, "Yan Other", "Other", None)]
    old, b = _frames(spark, batch)
    dim, assignment = merge_players(old, b)
    ids = {r.clean: r.player_id for r in assignment.collect()}
    assert ids["Ana Lopes"] == 1 and ids["Bruno Vidall"] == 2
    assert ids["Yan Other"] == 4 and ids["Zed Newman"] == 5
    rows = {r.player_id: r for r in dim.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[2].full_name == "Bruno Vidall" and rows[1].photo_url == "10.jpg"
    assert rows[3].full_name == "Carla Mendes"
    # the same batch again issues no new ids
    dim2, assignment2 = merge_players(dim, b)
    assert {r.clean: r.player_id for r in assignment2.collect()} == ids
    assert dim2.count() == 5


def test_one_id_per_batch_name(spark):
    # two made-up spellings both closest to the same old player
    batch = [(1, 21, "Bruno Vidall", None, None), (1, 20, "Bruno  Vidal", None, None)]
    old, b = _frames(spark, batch)
    _, assignment = merge_players(old, b)
    ids = sorted(r.player_id for r in assignment.collect())
    assert ids[0] == 2 and ids[1] == 4


def test_display_names(spark):
    dim = spark.createDataFrame([(1, 1, "Ana Lopes", "Lopes"), (1, 2, "Rui Lopes", "Lopes"),
                                 (1, 3, "Eva Costa", None), (1, 4, None, None)],
                                "comp_id BIGINT, player_id BIGINT, full_name STRING, web_name STRING")
    got = {r.player_id: (r.short, r.player_name) for r in display_names(dim).collect()}
    assert got == {1: ("Lopes", "A. Lopes"), 2: ("Lopes", "R. Lopes"), 3: ("Costa", "Costa"), 4: (None, None)}
