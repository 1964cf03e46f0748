from collections import Counter

from sessionflow import schemas
from sessionflow.plans import publication
from sessionflow.plans import reference_sql as R
from tests.helpers import duck_rows


def test_rare_profiles_are_hidden_step_by_step(spark):
    groups = {("f", "Peru"): 5, ("f", "Chad"): 3, ("f", "Fiji"): 2, ("m", "Peru"): 4, (None, "Oman"): 1, ("x", None): 1}
    people = [(g, c) for (g, c), n in groups.items() for _ in range(n)]
    found = publication.coarser_profiles(spark.createDataFrame(people, "gender string, country string")).collect()
    public = {(r.gender, r.country): (r.public_gender, r.public_country) for r in found}
    assert public == {
        ("f", "Peru"): ("f", "Peru"),
        ("f", "Chad"): ("f", None),
        ("f", "Fiji"): ("f", None),
        ("m", "Peru"): (None, None),
        (None, "Oman"): (None, None),
        ("x", None): (None, None),
    }


def test_profiles_rare_to_the_end_are_left_out(spark):
    people = spark.createDataFrame([("m", "Peru")] * 4, "gender string, country string")
    assert publication.coarser_profiles(people).isEmpty()


def test_published_listeners_cannot_be_told_apart_or_traced(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = publication.publish_anonymous_dataset(spark, folder).collect()
    sharing = Counter((r.gender, r.country) for r in first)
    assert min(sharing.values()) >= 5
    assert len({r.listener for r in first}) == len(first)
    assert all(r.listener.startswith("user_") and r.listener[5:].isdigit() for r in first)
    _, counts = duck_rows(folder, f"WITH {R._TRIAGED} SELECT count(*), count(DISTINCT traid) FROM triaged WHERE reason IS NULL GROUP BY userid")
    assert not Counter((r.plays, r.tracks) for r in first) - Counter(counts)
    again = publication.publish_anonymous_dataset(spark, folder).collect()
    assert not {r.listener for r in first} & {r.listener for r in again}
    assert Counter(tuple(r)[1:] for r in first) == Counter(tuple(r)[1:] for r in again)


def test_no_plays_publish_nothing(spark, tmp_path):
    plays = spark.createDataFrame([], schemas.RAW_PLAYS)
    listeners = spark.createDataFrame([], schemas.RAW_LISTENERS)
    publication.publish_plays(plays, listeners, str(tmp_path / "plays"), str(tmp_path / "profiles"))
    assert publication.read_tsv(spark, str(tmp_path / "plays"), publication.PUBLIC_PLAYS).isEmpty()


def test_plays_are_published_without_a_join_by_listener(spark, tmp_path, monkeypatch):
    # Made-up listeners; the four of the last kind are too few to be published.
    people = [(f"u{i}", "f" if i < 5 else None) for i in range(9)]
    listeners = spark.createDataFrame([{"userid": u, "gender": g, "country": "Peru" if g else None} for u, g in people], schemas.RAW_LISTENERS)
    plays = spark.createDataFrame([{"userid": u, "timestamp": "2021-05-01T00:00:00Z", "traid": "t", "traname": "n", "artname": "a"} for u, _ in people], schemas.RAW_PLAYS)
    written, write = [], publication.write_tsv
    monkeypatch.setattr(publication, "write_tsv", lambda df, path: (written.append(df), write(df, path)))
    publication.publish_plays(plays, listeners, str(tmp_path / "plays"), str(tmp_path / "profiles"))
    profiles, published = written
    assert {r.userid for r in profiles.collect()} == {r.userid for r in published.collect()}
    assert published.count() == 5
    assert "Exchange hashpartitioning(userid" not in published._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
