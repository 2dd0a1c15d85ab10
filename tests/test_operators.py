"""The table operators against brute force, on random rows with ties, nulls and one dominant key."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, timestamp_at, collect_rows
from wardflow.operators import pairs
from wardflow.operators.dedup import mask_except_first_row
from wardflow.operators.documents import sort_by_priority
from wardflow.operators.frames import create_literal_df
from wardflow.operators.graph import connected_components
from wardflow.operators.intervals import compute_interval_coverage, overlap_join
from wardflow.operators.joins import splittable_join
from wardflow.operators.nearest import find_nearest_neighbours
from wardflow.operators.ordered import (
    asof_join,
    add_next_start,
    add_running_aggregates,
    sort_records,
)
from wardflow.operators.quantiles import compute_exact_quantiles
from wardflow.operators.reshape import one_hot
from wardflow.operators.selection import project_features


@pytest.fixture
def rng():
    return random.Random(7)


def random_skewed_key(rng):
    return rng.choice([0, 0, 0, 1, 2, 3])


def test_next_start_crosses_blocks_and_skips_untimed_rows(spark, rng):
    rows = [
        (
            random_skewed_key(rng),
            row,
            rng.choice([None, *[timestamp_at(hours=rng.randrange(0, 200, 5))] * 9]),
        )
        for row in range(300)
    ]
    timed = sorted((key, start, row) for key, row, start in rows if start)
    following = {
        this[2]: later[2] for this, later in pairwise(timed) if this[0] == later[0]
    }
    linked = add_next_start(
        create_literal_df(spark, rows, "key int, row int, start timestamp_ntz"),
        ["key"],
        "start",
        "row",
    )
    assert_same_rows(
        linked.selectExpr("row", "next.row AS later"),
        [(row, following.get(row)) for _, row, _ in rows],
    )


@pytest.mark.parametrize("operation", [sum, min, max])
def test_running_values_equal_a_plain_scan(spark, rng, operation):
    rows = [
        (
            random_skewed_key(rng),
            place,
            rng.choice([None, None, rng.randrange(-50, 50)]),
        )
        for place in range(200)
    ]

    def combine(*values):
        present = [value for value in values if value is not None]
        return operation(present) if present else None

    expected = []
    for key in range(4):
        places, values = zip(
            *((place, value) for own, place, value in rows if own == key), strict=True
        )
        scan = list(accumulate(values, combine))
        expected += [
            (place, value, scan[-1]) for place, value in zip(places, scan, strict=True)
        ]
    df = create_literal_df(spark, rows, "key int, place int, value int")
    result = add_running_aggregates(
        df,
        ["key"],
        ["place"],
        expr("place div 7"),
        operation.__name__,
        {"so_far": df["value"]},
    )
    assert_same_rows(result.select("place", "so_far", "so_far_overall"), expected)


def test_asof_join_keeps_every_row_and_never_looks_ahead(spark, rng):
    series = [
        (key, timestamp_at(hours=hour), rng.choice([None, hour]))
        for key in (0, 1)
        for hour in range(10, 300, 20)
    ]
    asked = [
        (
            random_skewed_key(rng),
            rng.choice([None, *[timestamp_at(hours=rng.randrange(0, 400, 10))] * 9]),
        )
        for _ in range(150)
    ]
    expected = []
    for key, moment in asked:
        known = [
            (value, time)
            for own, time, value in series
            if own == key and value and moment and time <= moment
        ]
        expected.append((key, moment, *max(known, default=(None, None))))
    joined = asof_join(
        create_literal_df(spark, asked, "key int, moment timestamp_ntz"),
        create_literal_df(spark, series, "key int, time timestamp_ntz, value int"),
        ["key"],
        "moment",
        "time",
        ["value"],
    )
    assert_same_rows(joined, expected)


def test_overlap_join_finds_each_pair_once_even_for_endless_spans(spark, rng):
    def spans():
        starts = [rng.choice([0, 7 * 1024]) + rng.randrange(60) for _ in range(60)]
        ends = [
            rng.choice(
                [
                    None,
                    datetime(9999, 12, 31),
                    *(timestamp_at(day + n) for n in (-1, 0, 1, 7, 20)),
                ]
            )
            for day in starts
        ]
        return [
            (random_skewed_key(rng), row, timestamp_at(starts[row]), ends[row])
            for row in range(60)
        ]

    lefts, rights = spans(), spans()
    expected = [
        (left, right, max(a, c), min(b, d))
        for (key, left, a, b), (other, right, c, d) in product(lefts, rights)
        if key == other and b and d and max(a, c) < min(b, d)
    ]
    joined = overlap_join(
        create_literal_df(
            spark, lefts, "key int, one int, a timestamp_ntz, b timestamp_ntz"
        ),
        create_literal_df(
            spark, rights, "key int, other int, c timestamp_ntz, d timestamp_ntz"
        ),
        ["key"],
        ("a", "b"),
        ("c", "d"),
    )
    assert_same_rows(
        joined.select("one", "other", "overlap_start", "overlap_end"), expected
    )


def test_covered_time_counts_each_hour_once(spark, rng):
    spans = [
        (
            random_skewed_key(rng),
            start := rng.randrange(3000),
            start + rng.choice([1, 24, 400]),
        )
        for _ in range(40)
    ] * 2
    hours = defaultdict(set)
    for key, start, end in spans:
        hours[key].update(range(start, end))
    counts = Counter(key for key, _, _ in spans)
    expected = [
        (
            key,
            counts[key],
            timestamp_at(hours=min(own)),
            timestamp_at(hours=max(own) + 1),
            len(own) * 3600,
        )
        for key, own in hours.items()
    ]
    rows = [
        (key, timestamp_at(hours=start), timestamp_at(hours=end))
        for key, start, end in spans
    ]
    df = create_literal_df(
        spark, rows, "key int, start timestamp_ntz, end timestamp_ntz"
    )
    assert_same_rows(compute_interval_coverage(df, ["key"], "start", "end"), expected)


def test_exact_quantiles_across_signs_and_magnitudes(spark, rng):
    groups = {
        "spread": [rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 9) for _ in range(301)]
        + [0.0, -0.0],
        "dense": [7.4 + rng.random() * 1e-4 for _ in range(200)],
        "repeats": [float(rng.randrange(3)) for _ in range(100)],
        "single": [5.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    shares = {"lowest": 0.0, "tenth": 0.1, "median": 0.5, "highest": 1.0}
    expected = [
        (name, len(values), min(values), sum(values) / len(values), max(values))
        + tuple(np.quantile(values, list(shares.values())).tolist())
        for name, values in groups.items()
    ]
    df = create_literal_df(spark, rows, "name string, number double")
    assert_same_rows(compute_exact_quantiles(df, ["name"], "number", shares), expected)


@pytest.mark.parametrize("pairs_per_task", [10, 1_000_000])
@pytest.mark.parametrize("two_sided", [False, True])
def test_co_occurrences_are_exact_with_wide_baskets(
    spark, rng, monkeypatch, two_sided, pairs_per_task
):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", pairs_per_task)

    def side():
        return {
            basket: sorted(rng.sample(range(30), 25 if basket < 4 else 3))
            for basket in range(40)
        }

    def frame(baskets):
        rows = [(basket, item) for basket, items in baskets.items() for item in items]
        return create_literal_df(spark, rows, "basket int, item int")

    left = side()
    right = side() if two_sided else left
    together = Counter(
        pair
        for b in left
        for pair in (
            product(left[b], right[b]) if two_sided else combinations(left[b], 2)
        )
    )
    own = [
        Counter(item for items in baskets.values() for item in items)
        for baskets in (left, right)
    ]
    expected = [
        (a, b, count, own[0][a], own[1][b])
        for (a, b), count in together.items()
        if count >= 3
    ]
    assert_same_rows(
        pairs.count_co_occurrences(frame(left), frame(right) if two_sided else None, 3),
        expected,
    )


def test_connected_components_follow_long_paths(spark, rng):
    nodes = rng.sample(range(1000), 90)
    path = nodes[:60]
    ring = nodes[60:70]
    star = nodes[70:]
    edges = [
        *pairwise(path),
        *pairwise([*ring, ring[0]]),
        *((max(star), node) for node in star),
        (2000, 2000),
    ]
    components = connected_components(
        create_literal_df(spark, edges * 2, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        components,
        [(node, min(group)) for group in (path, ring, star) for node in group],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_splittable_join_equals_a_plain_join_across_id_widths(spark, how):
    left = create_literal_df(
        spark,
        [(1, 1), (1, 1), (1, 2), (1, None), (None, 1), (2**40, 1)],
        "a bigint, b bigint",
    )
    right = create_literal_df(
        spark,
        [(1, 1, "x"), (1, 1, "y"), (1, None, "z"), (None, 1, "z")],
        "a int, b int, c string",
    )
    assert_same_rows(
        splittable_join(left, right, ["a", "b"], how), left.join(right, ["a", "b"], how)
    )


def test_one_of_many_copies_keeps_its_text(spark):
    rows = [
        (1, 2, "late"),
        *[(1, 1, "early")] * 20,
        (1, None, "untimed"),
        (2, None, "only"),
    ]
    df = create_literal_df(spark, rows, "key int, time int, text string").repartition(5)
    kept = collect_rows(mask_except_first_row(df, ["key"], "text", ["time", "text"]))
    assert Counter(text for _, _, text in kept) == {"early": 1, "only": 1, "": 21}


def test_sorting_puts_nulls_last_and_ids_in_text_order(spark):
    df = create_literal_df(spark, [["2_1"], [None], ["10_1"]], "record string")
    assert collect_rows(sort_records(df, ["record"])) == [("10_1",), ("2_1",), (None,)]


def test_priority_sorts_before_time(spark):
    rows = [(1, "other", 0), (1, "low", None), (1, "low", 1), (1, "high", 9)]
    df = create_literal_df(spark, rows, "key int, kind string, time int")
    ordered = sort_by_priority(df, ["key"], "kind", ["high", "low"], "time")
    assert collect_rows(ordered.drop("priority")) == rows[::-1]


def test_indicator_names_may_hold_any_character(spark):
    values = ["1.0 ET/Trach", "won't `go`\\"]
    df = create_literal_df(
        spark,
        [(value, 1) for value in [*values, "unlisted", None]],
        "speech string, pulse int",
    )
    encoded = one_hot(df, {"speech": values, "absent": ["x"], "pulse": []})
    assert encoded.columns == ["pulse", *(f"speech->{value}" for value in values)]
    assert collect_rows(project_features(encoded, [], ["speech"])) == [
        (1, 0),
        (0, 1),
        (0, 0),
        (0, 0),
    ]


def test_nearest_points_with_a_dominant_owner_on_one_spot(spark):
    rows = [(at, 0, 0.5, 0.5) for at in range(600)] + [
        (600, 1, 0.5, 0.5),
        (601, 2, 0.2, 0.9),
    ]
    found = find_nearest_neighbours(
        create_literal_df(spark, rows, "id int, owner int, x double, y double"),
        "id",
        "owner",
        "xy",
        3,
    )
    expected = [
        (at, place, distance)
        for at in range(600)
        for place, distance in ((1, 0.0), (2, 0.5))
    ]
    expected += [
        (at, place, distance)
        for at, distance in ((600, 0.0), (601, 0.5))
        for place in (1, 2, 3)
    ]
    assert_same_rows(found.drop("neighbour"), expected)
