"""Player jobs against DuckDB statements of the same rules."""

import collections

from pyspark.sql import functions as F

from rivulet.plans import players
from tests.oracle import assert_same, duck

T = ["players", "player_attributes"]


def test_yearly_scores_and_means(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(players.player_year_scores_job(spark, d), d, players.PLAYER_YEAR_SCORES_SQL, T)
        assert_same(players.player_attribute_means_job(spark, d), d, players.PLAYER_ATTRIBUTE_MEANS_SQL, T)
        assert_same(players.attribute_year_udf_job(spark, d), d, players.ATTRIBUTE_YEAR_SQL, T)


def _brute_top(scores, k):
    ordered = sorted(scores, key=lambda r: (r[1] is None, -(r[1] or 0)))
    return ordered[:k]


def test_top_players_by_year(spark, odd):
    _, scored = duck(odd, players.PLAYER_YEAR_SCORES_SQL, T)
    profiles = {r.player_api_id: r.player_name for r in spark.read.parquet(f"{odd}/players.parquet").collect()}
    by_year = collections.defaultdict(list)
    for pid, year, *_, score in scored:
        by_year[year].append((pid, score))
    got = collections.defaultdict(list)
    for r in players.striker_selection_by_year_job(spark, odd).collect():
        got[r.year].append(r)
    for year, rows in by_year.items():
        top = _brute_top(rows, 20)
        cutoff = top[-1][1]
        expect_sure = {p for p, s in top if s is not None and (cutoff is None or s > cutoff)}
        mine = got.get(year, [])
        assert {r.player_api_id for r in mine} >= {p for p in expect_sure if p in profiles}
        assert all(r.player_api_id in profiles and r.player_name == profiles[r.player_api_id] for r in mine)
        assert all(1 <= r.score_rank <= 20 for r in mine)


def test_select_top_players_keeps_order_of_steps(spark):
    attrs = spark.createDataFrame(
        [(str(i), "2016-01-01 00:00:00", str(i), "0", "0") for i in range(1, 25)]
        + [("99", "2016/03/18", "99", "99", "99"), ("98", None, "99", "99", "99")],
        "player_api_id string, date string, finishing string, shot_power string, acceleration string")
    # player 24, the best, has no profile: 19 rows remain and nobody is promoted
    profiles = spark.createDataFrame(
        [(str(i), str(i), f"p{i}", "0", "1990-01-01", "180", "170") for i in range(1, 24)],
        "id string, player_api_id string, player_name string, player_fifa_api_id string, birthday string, "
        "height string, weight string")
    got = players.select_top_players(profiles, attrs, 2016, k=20)
    ids = sorted(int(r.player_api_id) for r in got.collect())
    assert ids == list(range(5, 24))
    assert got.columns[0] == "player_api_id" and got.columns[-1] == "weighted_score"
    assert got.where(F.col("player_api_id") == "23").first().weighted_score == 46.0


def test_weighted_score_is_a_sum(spark):
    attrs = spark.createDataFrame([("1", "2016-02-01", "80", "70", "60"), ("1", "2016-05-01", "NA", None, "71.0")],
                                  "player_api_id string, date string, finishing string, shot_power string, "
                                  "acceleration string")
    r = players.yearly_scores(attrs).first()
    assert (r.finishing, r.shot_power, r.acceleration) == (80.0, 70.0, 65.5)
    assert r.weighted_score == 2 * 80 + 70 + 65.5


def test_similar_names_equal_brute_force(spark, sf001):
    import itertools
    import random

    from rivulet.plans.player_names import plain_name, similar_names

    rng = random.Random(1)
    names = [r.player_name for r in spark.read.parquet(f"{sf001}/players.parquet").collect()]
    changed = [n[:i] + rng.choice("aeiou") + n[i + 1:] for n in names for i in [rng.randrange(len(n))]]
    names += changed + ["José  Ramos", "jose ramos", "JOSE RAMOS ", "a", "", " ", "aa", "aaa", "Ba Baba", "Ab Abab", None]
    born = {n: {rng.choice(["1990", "1991", None]) for _ in range(2)} for n in names}
    players = spark.createDataFrame([(n, d) for n, days in born.items() for d in days], "player_name string, birthday string")
    pieces = {n: {p[i:i + 2] for p in [plain_name(n)] for i in range(len(p) - 1)} for n in born if n is not None}
    want = {}
    for a, b in itertools.combinations(sorted(n for n in pieces if pieces[n]), 2):
        common, both = len(pieces[a] & pieces[b]), len(pieces[a] | pieces[b])
        if 10 * common >= 7 * both:
            want[a, b] = common / both, bool((born[a] & born[b]) - {None})
    got = similar_names(players).collect()
    assert {(r.name_a, r.name_b): (r.similarity, r.same_birthday) for r in got} == want and len(got) == len(want)
    assert plain_name(" ÉÀ\tÖ  x ") == "ea o x"


def test_similar_names_meet_and_few_others_do():
    import itertools
    import random
    from fractions import Fraction

    from rivulet.plans.player_names import _meeting_points

    rng = random.Random(3)
    for size, kinds, most in ((2, 6, 1), (10, 250, 0.05), (30, 400, 0.1), (90, 900, 1), (260, 2000, 1)):
        names = []
        for _ in range(60):
            name = set(rng.sample(range(kinds), size))
            near = set(rng.sample(sorted(name), size - size // 8)) | {rng.randrange(kinds) for _ in range(size // 12)}
            names += [sorted(name), sorted(near)]
        points = [set(_meeting_points(n, Fraction("0.7"))[1]) for n in names]
        similar = others = 0
        for (a, at), (b, bt) in itertools.combinations(zip(map(set, names), points), 2):
            if 10 * len(a & b) >= 7 * len(a | b):
                assert at & bt
                similar += 1
            else:
                others += not at.isdisjoint(bt)
        assert similar >= 10 and others <= most * len(names) ** 2 / 2
