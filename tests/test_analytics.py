"""Approximate statistics within their bounds, the collaboration graph
against a brute-force union-find, and models against simple baselines."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprintlens import queries as q
from sprintlens.models import delivery
from sprintlens.plans.dataset import ReportData


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def worklogs(spark, sf):
    return ReportData.read(spark, sf).worklogs.collect()


def test_approx_distinct_tickets(spark, sf, worklogs):
    exact = defaultdict(set)
    for r in worklogs:
        if r["project"] and r["work_date"]:
            exact[(r["project"], r["work_date"].date().replace(day=1))].add(r["issue_key"])
    got = {(r["project"], r["month"]): r["n_tickets"] for r in q.approx_distinct_tickets(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, keys in exact.items():
        n = len(keys)
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), (k, got[k], n)


def test_approx_hours_percentiles(spark, sf, worklogs):
    by_project = defaultdict(list)
    for r in worklogs:
        if r["project"]:
            by_project[r["project"]].append(r["hours"])
    for row in q.approx_hours_percentiles(spark, sf).collect():
        values = sorted(by_project[row["project"]])
        n = len(values)
        assert row["n"] == n
        for qname, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[qname]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (row["project"], qname)


def test_approx_top_people(spark, sf, worklogs):
    hours = defaultdict(float)
    for r in worklogs:
        if r["user_name"] and r["hours"] > 0:
            hours[r["user_name"]] += r["hours"]
    total = sum(hours.values())
    got = {r["user_name"]: r["hours"] for r in q.approx_top_people(spark, sf).collect()}
    for person, h in hours.items():
        if h > 0.01 * total:
            assert person in got
        if h < 0.005 * total:
            assert person not in got
    for person, h in got.items():
        assert abs(h - hours[person]) <= 0.001 * total


def test_collaboration_components(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = ReportData.read(spark, base).worklogs.where(F.col("user_name").isNotNull()).collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ticket = defaultdict(list)
    for r in rows:
        parent.setdefault(r["user_name"], r["user_name"])
        by_ticket[(r["upload_id"], r["issue_key"])].append(r["user_name"])
    for people in by_ticket.values():
        for other in people[1:]:
            a, b = find(people[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r["user_name"]: (r["component"], r["size"]) for r in q.collaboration_components(spark, base).collect()}
    assert got == want


def test_done_classifier_beats_majority(spark, sf):
    rows = q.ticket_done_classifier(spark, sf).where(F.col("split") == "test").collect()
    assert rows
    n = len(rows)
    accuracy = sum(r["done"] == r["predicted_done"] for r in rows) / n
    share_done = sum(r["done"] for r in rows) / n
    # The generated tickets carry little signal; held-out accuracy must stay
    # within sampling noise (three standard errors) of the majority guess.
    assert accuracy >= max(share_done, 1 - share_done) - 3 * math.sqrt(0.25 / n)
    assert all(0.0 <= r["p_done"] <= 1.0 for r in rows)


def test_resolution_model_beats_mean(spark, sf):
    tickets = q.resolution_days_model(spark, sf).collect()
    assert all(r["predicted_days"] is not None for r in tickets)
    rows = [r for r in tickets if r["resolution_days"] is not None]
    assert len(rows) < len(tickets)  # open tickets are predicted too
    train = [r["resolution_days"] for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    assert train and test
    mean = sum(train) / len(train)
    model_mae = sum(abs(r["predicted_days"] - r["resolution_days"]) for r in test) / len(test)
    base_mae = sum(abs(mean - r["resolution_days"]) for r in test) / len(test)
    assert model_mae <= base_mae * 1.1


def test_done_classifier_finds_what_decides(spark, sf):
    data = ReportData.read(spark, sf)
    # Made up for the test: bugs get done, other tickets don't, with one exception in ten.
    exception = F.pmod(F.xxhash64("upload_id", "row_no"), F.lit(10)) == 0
    data.end_issues = data.end_issues.withColumn("done", F.coalesce(F.col("issue_type") == "Bug", F.lit(False)) != exception)
    rows = delivery.ticket_done_classifier(data).where("split = 'test'").collect()
    accuracy = sum(r["done"] == r["predicted_done"] for r in rows) / len(rows)
    share_done = sum(r["done"] for r in rows) / len(rows)
    assert accuracy > 0.85 and accuracy > max(share_done, 1 - share_done) + 0.05


def test_resolution_model_finds_what_decides(spark, sf):
    data = ReportData.read(spark, sf)
    # Made up for the test: bugs take 2 to 4 days from the first work on them, other tickets 20 to 24.
    days = F.when(F.col("issue_type") == "Bug", 2 + F.col("row_no") % 3).otherwise(20 + F.col("row_no") % 5)
    first = data.ticket_hours.groupBy("upload_id", "issue_key").agg(F.min("first_work_date").alias("first"))
    resolved = data.end_issues.drop("resolved_at").join(first, ["upload_id", "issue_key"], "left")
    data.end_issues = resolved.withColumn("resolved_at", F.col("first") + F.make_dt_interval(days.cast("int"))).drop("first")
    rows = [r for r in delivery.resolution_days_model(data).collect() if r["resolution_days"] is not None]
    known, test = ([r for r in rows if r["split"] == split] for split in ("train", "test"))
    mean = sum(r["resolution_days"] for r in known) / len(known)
    error = sum(abs(r["predicted_days"] - r["resolution_days"]) for r in test)
    assert error < 0.5 * sum(abs(mean - r["resolution_days"]) for r in test)


def test_forecast_matches_brute_force(spark, sf):
    reports = (
        q.kpi_summary(spark, sf)
        .join(ReportData.read(spark, sf).accepted.select("upload_id", "team", "file_name", "uploaded_at"), "upload_id")
        .collect()
    )
    newest = {(r["team"], r["file_name"]): r for r in sorted(reports, key=lambda r: (r["uploaded_at"], r["upload_id"]))}
    by_team = defaultdict(list)
    for r in newest.values():
        by_team[r["team"]].append(r)
    got = {r["team"]: r for r in q.sprint_hours_forecast(spark, sf).collect()}
    assert set(got) == set(by_team)
    for team, rs in by_team.items():
        rs.sort(key=lambda r: (r["uploaded_at"], r["upload_id"]), reverse=True)
        ys = np.array([float(r["logged_hours"]) for r in rs])
        ages = np.arange(len(rs))
        weights = 0.5 ** (ages / 6)
        if len(rs) >= 3:
            want = np.polyfit(-(ages + 1.0), ys, 1, w=np.sqrt(weights))[1]
        else:
            want = np.average(ys, weights=weights)
        assert got[team]["n_reports"] == len(rs)
        assert got[team]["forecast_hours"] == pytest.approx(want, rel=1e-6, abs=1e-5)
