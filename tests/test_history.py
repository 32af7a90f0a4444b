"""Hospital history, profiles from merged summaries and hospital twins, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

from carestar import queries
from carestar.plans import history, loads
from carestar.plans.twins import hospital_twins
from carestar.plans.warehouse import Warehouse, new_run_folder
from carestar.sources.feeds import clean_hospital_feed
from feeds import DAY1, hospital, hospital_feed


def test_a_hospital_that_moves_away_and_back_has_its_facts_where_it_was(spark):
    day = lambda k: DAY1 + dt.timedelta(k)
    rows = [hospital("1", "H", "NY", fetched_at=day(0)), hospital("1", "H", "TX", fetched_at=day(10)), hospital("1", "H", "TX", fetched_at=day(15)),
            hospital("1", "H", "NY", fetched_at=day(20)), hospital("2", "Stays", "TX", fetched_at=day(5))]
    periods = history.hospital_history(loads.tag_runs(clean_hospital_feed(hospital_feed(spark, rows))))
    found = sorted((r["provider_id"], str(r["valid_from"]), r["region"], str(r["valid_to"])) for r in periods.collect())
    at = lambda k: str(day(k).date())
    assert found == sorted([("1", "None", "Northeast", at(10)), ("1", at(10), "South", at(20)), ("1", at(20), "Northeast", "None"), ("2", "None", "South", "None")])
    key = lambda k: int(day(k).strftime("%Y%m%d"))
    facts = spark.createDataFrame([("1", key(k), n) for k, n in ((-9, 1), (9, 2), (10, 4), (19, None), (20, 16))] + [("2", key(12), 32)],
                                  "provider_id string, date_key int, encounter_volume long")
    by_region = {(r["region"], r["month"]): (r["facts"], r["total_encounters"], r["moved_facts"]) for r in history.volume_by_past_region(facts, periods).collect()}
    assert by_region == {("Northeast", 12): (1, 1, 0), ("Northeast", 1): (2, 18, 0), ("South", 1): (3, 36, 2)}


def test_profiles_keep_to_their_bounds(spark, medium):
    facts = queries.star_of(spark, medium).facts_with(hospital=True, date=True, diagnosis=True)
    exact = defaultdict(lambda: (set(), []))
    for r in facts.select("region", "category", "full_date", "hospital_key", "score").collect():
        d = r["full_date"]
        for grain, start in (("month", d.replace(day=1)), ("quarter", d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1)), ("year", d.replace(month=1, day=1))):
            ids, scores = exact[r["region"], r["category"], grain, start]
            ids.add(r["hospital_key"])
            scores.append(r["score"])
    profile = queries.region_period_profile(spark, medium).collect()
    assert len(profile) == len(exact)
    for r in profile:
        ids, scores = exact[r["region"], r["category"], r["grain"], r["period_start"]]
        assert r["facts"] == len(scores)
        assert abs(r["hospitals"] - len(ids)) <= (1 if len(ids) < 20 else 0.05 * len(ids))
        for share, limit in ((0.1, r["score_p10"]), (0.5, r["score_p50"]), (0.9, r["score_p90"])):
            assert sum(s < limit for s in scores) <= (share + 0.02) * len(scores)
            assert sum(s <= limit for s in scores) >= (share - 0.02) * len(scores)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_twins_equal_a_comparison_of_all_names(spark):
    dice, rows = random.Random(3), []
    for k in range(90):
        name = list(dice.choice(["Mercy", "St. Éloi", "Hope Clinic"]))
        for _ in range(dice.randrange(4)):
            at = dice.randrange(len(name))
            name[at:at + dice.randrange(2)] = dice.choice(["", "x", "yz"])
        rows.append((f"{k:03}", dice.choice(["", " "]) + "".join(name).upper(), dice.choice(["Rome", "rome  ", "Oslo"]), dice.choice(["NY", "ny"])))
    rows += [("900", "Mercy", None, "NY"), ("901", " ", "Rome", "NY"), ("902", " ", "Rome", "NY"), ("903", "long name " * 30, "Rome", "NY"), ("904", "long name " * 30 + "s", "Rome", "NY")]
    plain = lambda t: " ".join((t or "").lower().split())
    group = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            if a < b and all(plain(v) for v in (*a, *b)) and plain(a[2]) == plain(b[2]) and plain(a[3]) == plain(b[3]) and edits(plain(a[1]), plain(b[1])) <= 2:
                old, new = sorted((group[a[0]], group[b[0]]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    members = defaultdict(list)
    for i, g in group.items():
        members[g].append(i)
    wh = Warehouse(spark, new_run_folder(spark, "test-twins"))
    table = spark.createDataFrame(rows, "provider_id string, hospital_name string, city string, state string")
    got = {r["provider_id"]: (r["group_id"], r["ids"]) for r in hospital_twins(table, lambda df: wh.replace("staging", "twins", df)).collect()}
    assert got == {i: (g, len(ids)) for g, ids in members.items() if len(ids) > 1 for i in ids}


def test_pages_load_the_same_star_however_they_are_cut_and_spelled(spark):
    # Made-up records of one hospital and two scores, once snake case in one page, once display case in three.
    hospitals = [{"provider_id": "1", "hospital_name": "H", "state": "NY"}]
    scores = [{"provider_id": "1", "measure_id": "M", "measure_name": "Readmission", "score": s, "sample": "10", "start_date": "01/01/2020"} for s in (12.5, 7)]
    display = lambda r: {k.replace("_", " ").title(): str(v) for k, v in r.items()}
    one = [("hospital_general", hospitals), ("complications_deaths", scores)]
    other = [("complications_deaths", [display(scores[1])]), ("hospital_general", [display(hospitals[0])] * 2), ("complications_deaths", [display(scores[0])])]
    found = []
    for pages in (one, other):
        rows = [(k, name, DAY1, 0, 10, 200, json.dumps({"results": records})) for k, (name, records) in enumerate(pages)] + [(99, "complications_deaths", DAY1, 0, 10, 429, "{}")]
        folder = new_run_folder(spark, "test-pages")
        spark.createDataFrame(rows, "page_id long, dataset string, fetched_at timestamp_ntz, page_offset int, page_limit int, http_status int, body string").write.parquet(f"{folder}/feed_pages.parquet")
        found.append([tuple(r) for r in queries.pages_full_refresh(spark, folder).collect()])
    assert found[0] == found[1] == [("H", "NY", "Northeast", None, 2020, 1, "January", 1, 20, 20, 9.75)]
