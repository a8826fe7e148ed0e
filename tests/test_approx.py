"""Approximate queries stay within their error bounds of exact answers."""

from __future__ import annotations

import unicodedata

import numpy as np

from farelens.plans import approx, customers, event_audit
from farelens.plans.bookings import booking_fare_facts
from tests.compare import duckdb_rows


def test_distinct_drivers_per_booking_within_bounds(spark, sf01):
    got = approx.approx_distinct_drivers_per_booking(spark, sf01).toPandas().set_index("booking_id")
    exact = duckdb_rows(
        "SELECT booking_id, count(DISTINCT driver_id) AS d, count(*) AS n FROM booking_impression GROUP BY 1", sf01
    ).set_index("booking_id")
    joined = got.join(exact, how="outer")
    assert joined.notna().all().all()
    assert (joined["events"] == joined["n"]).all()
    err = (joined["drivers_estimate"] - joined["d"]).abs() / joined["d"].clip(lower=1)
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_distinct_drivers_per_city_day_within_bounds(spark, sf01):
    got = approx.approx_distinct_drivers_per_city_day(spark, sf01).toPandas()
    exact = duckdb_rows(
        """SELECT b.city_id, CAST(e.event_time + INTERVAL 330 MINUTE AS DATE) AS local_date,
                  count(DISTINCT e.driver_id) AS d
           FROM booking_impression e JOIN app_booking b ON b.booking_id = e.booking_id
           WHERE e.driver_id IS NOT NULL AND e.event_time IS NOT NULL GROUP BY 1, 2""", sf01)
    got["local_date"] = got["local_date"].astype("datetime64[us]")
    exact["local_date"] = exact["local_date"].astype("datetime64[us]")
    joined = got.merge(exact, on=["city_id", "local_date"], how="outer")
    assert len(joined) == len(got) == len(exact)
    err = (joined["drivers_estimate"] - joined["d"]).abs() / joined["d"]
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def _rank_ok(values: np.ndarray, value: float, q: float, slack: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, value, side="left") + 1
    hi = np.searchsorted(values, value, side="right")
    target = q * n
    return value in values and (lo - slack * n <= target + 1) and (hi + slack * n >= target - 1)


def test_lateness_quantiles_are_actual_values_near_rank(spark, sf01):
    got = approx.approx_lateness_quantiles(spark, sf01).toPandas()
    raw = duckdb_rows(
        """SELECT event_name, date_diff('microsecond', event_time, received_at) / 1e6 AS late
           FROM (SELECT DISTINCT ON (_id) * FROM booking_impression) WHERE event_time IS NOT NULL""", sf01)
    for _, row in got.iterrows():
        name = row["event_name"]
        group = raw[raw["event_name"].isna()] if name is None else raw[raw["event_name"] == name]
        assert row["rows"] == len(group)
        values = group["late"].round(6).to_numpy()
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, round(row[col], 6), q, 0.01), (name, col)


def test_heavy_hitters_report_every_booking_above_one_percent(spark, sf01):
    got = approx.approx_heavy_hitter_bookings(spark, sf01).toPandas().set_index("booking_id")
    exact = duckdb_rows("SELECT booking_id, count(*) AS n FROM booking_impression GROUP BY 1", sf01).set_index(
        "booking_id")
    total = exact["n"].sum()
    must = set(exact.index[exact["n"] >= 0.01 * total])
    never = set(exact.index[exact["n"] < 0.005 * total])
    assert must <= set(got.index)
    assert not (never & set(got.index))
    diff = (got["events_estimate"] - exact.loc[got.index, "n"]).abs()
    assert (diff <= 0.001 * total).all()


def test_sample_is_reproducible_and_unbiased(spark, sf01):
    first = event_audit.sampled_event_extract(spark, sf01).toPandas()
    again = event_audit.sampled_event_extract(spark, sf01).toPandas()
    assert sorted(first["_id"]) == sorted(again["_id"])
    assert first["_id"].is_unique
    distinct = duckdb_rows("SELECT count(DISTINCT _id) AS n FROM booking_impression", sf01)["n"][0]
    expected, sd = 0.01 * distinct, np.sqrt(distinct * 0.01 * 0.99)
    assert abs(len(first) - expected) <= 4 * sd
    source = duckdb_rows("SELECT DISTINCT * FROM booking_impression", sf01)
    merged = first.merge(source, on=list(first.columns), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()


def test_identity_components_match_union_find(spark, sf01):
    got = customers.customer_identity_components(spark, sf01).toPandas().set_index("user_id")
    rows = duckdb_rows("SELECT user_id, customer_mobile FROM app_booking", sf01)
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict[str, int] = {}
    tests = {"5550000001", "5550000002", "5550000003", "5550000004"}
    for user, raw in zip(rows["user_id"], rows["customer_mobile"]):
        find(user)
        if raw is None or not isinstance(raw, str):
            continue
        mobile = "".join(ch for ch in raw if ch.isdigit()).lstrip("0")
        if not mobile or mobile in tests:
            continue
        if mobile in owner:
            a, b = find(owner[mobile]), find(user)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[mobile] = user
    members: dict[int, list[int]] = {}
    for user in parent:
        members.setdefault(find(user), []).append(user)
    assert set(got.index) == set(parent)
    for root, users in members.items():
        for u in users:
            assert got.loc[u, "component_id"] == min(users)
            assert got.loc[u, "component_size"] == len(users)


def test_assign_minutes_quantiles_within_bounds(spark, sf01):
    got = approx.approx_assign_minutes_quantiles(spark, sf01).toPandas().set_index("city_id")
    facts = booking_fare_facts(spark, sf01).where("driver_assigned_at is not null").toPandas()
    minutes = (facts["driver_assigned_at"] - facts["pickup_fare_additions"]).dt.total_seconds() / 60
    cities = dict(list(minutes.groupby(facts["city_id"])))
    assert set(cities) == set(got.index)
    for city, values in cities.items():
        assert got.loc[city, "bookings"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            assert _rank_ok(values.to_numpy(), got.loc[city, name], q, 0.01 + 1 / len(values))


def test_name_cleanup(spark, sf01):
    rows = {r.id: r for r in customers.customer_name_cleanup(spark, sf01).collect()}
    raw = duckdb_rows("SELECT id, first_name, last_name FROM auth_user", sf01)

    def clean(name):
        return " ".join(unicodedata.normalize("NFC", name).split()) or None if isinstance(name, str) else None

    assert len(rows) == len(raw) and any(r.name_changed for r in rows.values())
    for user, first, last in raw.itertuples(index=False):
        parts = [clean(first), clean(last)]
        same = [a == (b if isinstance(b, str) else None) for a, b in zip(parts, (first, last))]
        assert [rows[user].first_name, rows[user].last_name] == parts
        assert rows[user].full_name == (" ".join(filter(None, parts)) or None) and rows[user].name_changed == (not all(same))
