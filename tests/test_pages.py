"""JSON page scan: good pages, refusals, truncated bodies and key spellings."""

from __future__ import annotations

import datetime as dt
import json
import random

from carestar.plans import audits
from carestar.sources.pages import missing_ranges, page_records, parse_pages, quarantined_pages

T0 = dt.datetime(2024, 1, 2, 6, 0)

# Made-up page bodies for the test, covering the shapes a feed can return.
BODIES = [
    (1, "hospital_general", 200, '{"count": 3, "results": [{"Provider ID": "0101", "ZIP Code": "02134", '
                                 '"Hospital Name": "N/A", "extra": "x"}, {"provider_id": "0102", "state": "ny"}]}'),
    (2, "complications_deaths", 200, '{"count": 2, "results": [{"provider_id": "1", "score": 12.5, '
                                     '"sample": "1,234"}, {"provider_id": "1", "score": "Not Available"}]}'),
    (3, "complications_deaths", 429, '{"message": "Too many requests"}'),
    (4, "hospital_general", 200, '{"count": 3, "results": [{"a": '),
    (5, "hospital_general", 200, ''),
    (6, "hospital_general", 200, '{"count": 3, "results": null}'),
    (7, "hospital_general", 200, '[1, 2]'),
]


def pages(spark):
    rows = [(pid, ds, T0, 0, 100, status, body) for pid, ds, status, body in BODIES]
    return spark.createDataFrame(rows, "page_id long, dataset string, fetched_at timestamp_ntz, "
                                       "page_offset int, page_limit int, http_status int, body string")


def test_records_and_quarantine(spark):
    parsed = parse_pages(pages(spark))
    recs = {(r["page_id"], r["PROVIDER_ID"]): r for r in page_records(parsed).collect()}
    assert set(recs) == {(1, "0101"), (1, "0102"), (2, "1")}
    first = recs[(1, "0101")]
    assert first["ZIP_CODE"] == "02134" and first["HOSPITAL_NAME"] is None and first["STATE"] is None
    assert recs[(1, "0102")]["STATE"] == "ny"
    scores = [(r["SCORE"], r["SAMPLE"]) for r in page_records(parsed).where("page_id = 2").collect()]
    assert sorted(scores, key=str) == sorted([(12.5, None), (None, None)], key=str)
    reasons = {r["page_id"]: r["reason"] for r in quarantined_pages(parsed).collect()}
    assert reasons == {3: "http_status_429", 4: "malformed_json", 5: "empty_body", 7: "not_json_object"}


def test_coverage_and_headers(spark):
    parsed = parse_pages(pages(spark))
    cov = {r["dataset"]: r for r in audits.page_coverage_audit(parsed).collect()}
    hg = cov["hospital_general"]
    assert (hg["pages"], hg["good_pages"], hg["records"], hg["reported_count"], hg["refused_pages"]) == (5, 2, 2, 3, 0)
    keys = {(r["dataset"], r["raw_key"]): (r["normalized"], r["records"]) for r in audits.header_normalization(parsed).collect()}
    assert keys[("hospital_general", "ZIP Code")] == ("ZIP_CODE", 1)
    assert keys[("complications_deaths", "provider_id")] == ("PROVIDER_ID", 2)


def test_an_object_is_judged_apart_from_its_results(spark):
    # Made-up bodies: results that are no array, text after the object, two objects, a clash of key spellings.
    bodies = ['{"results": "none"}', '{"results": {"provider_id": "1"}}', '{"results": []} trailing', '{} {}', '{}, {}', ' {"count": 1}\n',
              '{"results": [{"ZIP Code": "1", "zip_code": "2"}]}']
    rows = [(i, "hospital_general", T0, 0, 100, 200, body) for i, body in enumerate(bodies)]
    parsed = parse_pages(spark.createDataFrame(rows, pages(spark).schema))
    assert {r["page_id"]: r["reason"] for r in quarantined_pages(parsed).collect()} == dict.fromkeys([2, 3, 4], "malformed_json")
    assert [(r["page_id"], r["ZIP_CODE"]) for r in page_records(parsed).collect()] == [(6, "1")]


def test_values_are_read_as_written_and_odd_elements_cost_only_themselves(spark):
    # Made-up bodies with numbers in text columns, digits inside texts, and elements that are no records.
    bodies = ['{"count": 4, "results": [5, {"zip_code": "7"}, null, [1, 2]]}',
              r'{"results": [{"zip_code": 1.50, "footnote": "a \"b\": 1.50, -2", "state": -0, "score": 1e1, "sample": 1234567890123456789, "city": "\\", "address": 7.0}]}']
    rows = [(i, "hospital_general", T0, 0, 100, 200, body) for i, body in enumerate(bodies)]
    parsed = parse_pages(spark.createDataFrame(rows, pages(spark).schema))
    found = page_records(parsed).collect()
    assert sorted((r["ZIP_CODE"] or "") for r in found if r["page_id"] == 0) == ["", "", "", "7"]
    (r,) = (r for r in found if r["page_id"] == 1)
    assert (r["ZIP_CODE"], r["FOOTNOTE"], r["STATE"], r["SCORE"], r["SAMPLE"], r["CITY"], r["ADDRESS"]) == (
        "1.50", 'a "b": 1.50, -2', "-0", 10.0, 1234567890123456789.0, "\\", "7.0")
    assert {r["records"] for r in audits.page_coverage_audit(parsed).collect()} == {5}


def test_missing_ranges_equal_a_look_at_every_position(spark):
    dice, rows, want = random.Random(1), [], set()
    for run in range(40):
        day, size, covered = dt.datetime(2024, 1, 1) + dt.timedelta(run, 3600), dice.choice([0, 9, 60, 61]), set()
        for page in range(dice.randrange(1, 9)):
            start, n, status = dice.randrange(70), dice.randrange(20), dice.choice([200, 200, 200, 429])
            if status == 200:
                covered |= set(range(start, start + n))
            # Made-up pages: only the first good one reports the run's size.
            body = {"count": size if page == 0 else "many", "results": [{"provider_id": "1"}] * n}
            rows.append((len(rows), "hospital_general", day, start, 20, 200 if page == 0 else status, json.dumps(body)))
            covered |= set(range(start, start + n)) if page == 0 else set()
        gap = None
        for at in range(size + 1):
            if at < size and at not in covered:
                gap = at if gap is None else gap
            elif gap is not None:
                want.add((day.date(), gap, at - gap))
                gap = None
    rows.append((len(rows), "complications_deaths", T0, 0, 20, 429, ""))
    want.add((T0.date(), 0, None))
    got = missing_ranges(parse_pages(spark.createDataFrame(rows, pages(spark).schema))).collect()
    assert len(got) == len(want) and {tuple(r)[1:] for r in got} == want
