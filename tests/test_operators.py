"""Test generic operators against brute-force results on random rows with many ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from starloom.operators.components import connected_components
from starloom.operators.constraints import (
    ConstraintViolation,
    find_orphaned_foreign_keys,
    require_no_violations,
)
from starloom.operators.dedupe import most_frequent_per_key, first_per_key, last_per_key
from starloom.operators.hierarchies import subtree_totals
from starloom.operators.history import apply_snapshot, upsert, versions_from_states
from starloom.operators.intervals import lookup_version_as_of
from starloom.operators.joins import semi_join, link, not_among
from starloom.operators.numbering import (
    key_offset,
    with_rank,
    with_row_numbers,
    with_surrogate_keys,
)
from starloom.operators.sieve import sifted
from tests.support import count_row_occurrences, configured, create_df

OPEN_END_DATE = date(9999, 12, 31)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(params=[1, 2])
def dice(request) -> random.Random:
    return random.Random(request.param)


def test_surrogate_keys_fit_double_precision_after_50k_writes(spark):
    num_partitions = 40
    keys = count_row_occurrences(
        with_surrogate_keys(
            spark.range(0, 400, 1, num_partitions), "key", ["id"], after=7
        ),
        "key",
    )
    assert (len(keys), min(keys)) == (400, 8)
    assert max(keys) / (num_partitions - 1) * 8000 * 50_000 < 2**53


def test_key_offsets_stay_unique_when_row_or_partition_range_overflows(spark):
    partition_ids = [0, 1, 2**20 - 1, 2**20, 2**20 + 1, 2**30 - 1]
    row_indexes = [0, 1, 2**24 - 1, 2**24, 2**24 + 1, 2**33 - 1]
    ids_df = create_df(
        spark,
        (
            [partition_id << 33 | row_index]
            for partition_id in partition_ids
            for row_index in row_indexes
        ),
        n="bigint",
    )
    offsets = count_row_occurrences(ids_df, key_offset("n"))
    assert (len(offsets), min(offsets)) == (len(partition_ids) * len(row_indexes), 0)


def test_first_and_last_per_key(spark, dice):
    values = [None, 0, 1, 2]
    rows = [
        (dice.choice([None, *range(30)]), dice.choice(values), n) for n in range(90)
    ]
    groups = [
        [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    ]
    df = create_df(spark, rows, key="int", value="int", n="int")

    expected_first = (
        min(group, key=lambda r: (r[1] is None, r[1] or 0, r[2])) for group in groups
    )
    expected_last = (
        max(group, key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for group in groups
    )
    assert count_row_occurrences(first_per_key(df, ["key"], ["value"])) == Counter(
        expected_first
    )
    assert count_row_occurrences(last_per_key(df, ["key"], ["value"])) == Counter(
        expected_last
    )


def test_most_frequent_per_key_breaks_ties_by_sort_order(spark):
    rows = [(1, "b", 2), (1, "a", 1), (2, "b", 3), (2, "a", 3)]
    counts_df = create_df(spark, rows, key="int", spelling="string", count="bigint")
    assert count_row_occurrences(
        most_frequent_per_key(counts_df, ["key"], ["spelling"])
    ) == Counter([(1, "b"), (2, "a")])


def test_joins_are_null_safe_and_preserve_duplicates(spark):
    df = create_df(spark, [["a"], ["a"], ["b"], [None]], name="string")
    lookup_df = create_df(spark, [("a", 1), (None, 2)], name="string", id="int")
    assert count_row_occurrences(link(df, lookup_df, ["name"], "id")) == {
        ("a", 1): 2,
        ("b", -1): 1,
        (None, 2): 1,
    }
    assert count_row_occurrences(semi_join(df, lookup_df, ["name"])) == {
        "a": 2,
        None: 1,
    }
    assert count_row_occurrences(
        not_among(df, lookup_df.union(lookup_df), ["name"])
    ) == {"b": 1}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr(
        "id", "IF(id % 5 = 0, NULL, STRING(id % 7)) AS part"
    )
    filter_keys_df = keys_df.filter("id % 97 = 0").selectExpr("INT(id) AS id", "part")
    matches = count_row_occurrences(sifted(keys_df, filter_keys_df))
    assert count_row_occurrences(filter_keys_df) <= matches
    assert matches.total() < 1.01 * filter_keys_df.count()


def test_finds_orphaned_foreign_keys_per_column(spark):
    df = create_df(spark, [(1, 1), (2, 1), (2, 2)], shop="int", item="int")
    parents = {
        "shop": create_df(spark, [[1]], id="int"),
        "item": create_df(spark, [[1], [2]], id="int"),
    }
    orphans_df = find_orphaned_foreign_keys(df, parents)
    assert count_row_occurrences(orphans_df) == Counter([("shop", 2, 2)])
    with pytest.raises(ConstraintViolation, match="lost shops, such as .*'id': 2"):
        require_no_violations(orphans_df, "lost shops")


def test_row_numbers_are_consecutive_across_partitions(spark, dice):
    values = dice.sample(range(10_000), 500)
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = with_row_numbers(
            create_df(spark, zip(values), value="int"), "n", ["value"], 40
        )
        assert count_row_occurrences(numbered_df, "n", "value") == Counter(
            enumerate(sorted(values), 41)
        )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_ties_share_rank_across_partitions(spark, dice, within):
    rows = [
        (n, dice.choice("aab"), dice.choice([5, 5, 5, *range(9)])) for n in range(200)
    ]

    def expected_rank(team: str, score: int) -> int:
        return 1 + sum(
            other_score > score and (not within or other_team == team)
            for _, other_team, other_score in rows
        )

    df = create_df(spark, rows, id="int", team="string", score="int")
    with configured(spark, NO_COALESCE_CONF):
        actual = count_row_occurrences(with_rank(df, "rank", "score", ["id"], within))
    assert actual == Counter((*row, expected_rank(*row[1:])) for row in rows)


def test_upsert_updates_all_matches_and_preserves_unmatched_target_rows(spark):
    target_df = create_df(
        spark, [(1, "a", 1), (2, "a", 2), (3, "b", 3)], id="int", key="string", v="int"
    )
    changes = upsert(
        target_df,
        create_df(spark, [("a", None), ("c", 9)], key="string", v="int"),
        ["key"],
    )
    assert count_row_occurrences(changes.stored) == Counter(
        [(1, "a", None, True), (2, "a", None, True), (3, "b", 3, False)]
    )
    assert count_row_occurrences(changes.added) == Counter([("c", 9)])


def test_apply_snapshot_expires_only_changed_active_versions(spark):
    past_date = date(2020, 1, 1)
    today = date(2024, 3, 1)
    yesterday = date(2024, 2, 29)
    columns = {"key": "string", "income": "int", "start_dt": "date", "end_dt": "date"}
    history = [
        *[
            (key, 1, past_date, OPEN_END_DATE, "Y")
            for key in ("same", "changed", "absent", "twice")
        ],
        ("twice", 2, past_date, OPEN_END_DATE, "Y"),
        ("blank", None, past_date, OPEN_END_DATE, "Y"),
        ("closed", 1, past_date, past_date, "N"),
    ]
    incomes = {"same": 1, "changed": 2, "twice": 2, "blank": 0, "closed": 1, "new": 1}
    changes = apply_snapshot(
        create_df(spark, history, **columns, is_active="string"),
        create_df(
            spark,
            [(*state, today, OPEN_END_DATE) for state in incomes.items()],
            **columns,
        ),
        ["key"],
        tracked={"income": "0"},
    )
    assert count_row_occurrences(
        changes.stored.filter("changed"), "key", "income", "end_dt", "is_active"
    ) == Counter([("changed", 1, yesterday, "N"), ("twice", 1, yesterday, "N")])
    assert changes.stored.count() == len(history)
    assert count_row_occurrences(changes.added, "key", "reopened") == Counter(
        [("changed", True), ("closed", False), ("new", False)]
    )


def test_reverting_to_earlier_values_creates_new_version(spark):
    states = [
        ("k", date(2024, 1, day), income)
        for day, income in enumerate([None, 0, 5, 0], 1)
    ]
    states_df = create_df(spark, states, key="string", start_dt="date", income="int")
    versions_df = versions_from_states(states_df, ["key"], {"income": "0"})
    assert count_row_occurrences(
        versions_df, "day(start_dt)", "income", "end_dt", "is_active"
    ) == Counter(
        [
            (1, None, date(2024, 1, 2), "N"),
            (3, 5, date(2024, 1, 3), "N"),
            (4, 0, OPEN_END_DATE, "Y"),
        ]
    )


def test_as_of_lookup_handles_overlaps_gaps_and_inverted_intervals(spark, dice):
    days = [date(2023, 12, 1) + timedelta(n) for n in range(150)]
    start_dates = [dice.choice(days) for _ in range(60)]
    versions = [
        (
            dice.choice("aaabcd"),
            key,
            start,
            start + timedelta(dice.choice([-3, 0, 1, 2, 9, 40])),
        )
        for key, start in enumerate(start_dates)
    ] + [("d", 98, date(1900, 1, 1), days[70]), ("d", 99, days[100], OPEN_END_DATE)]
    lookup_keys = [(member, day) for member in "abcde" for day in days]

    expected = Counter()
    for member, day in lookup_keys:
        valid_versions = [
            (s, key) for m, key, s, end in versions if m == member and s <= day <= end
        ]
        if valid_versions:
            expected[member, day, max(valid_versions)[1]] += 1
    result_df = lookup_version_as_of(
        create_df(
            spark,
            [*lookup_keys, *lookup_keys[:9], ("a", None)],
            member="string",
            day="date",
        ),
        create_df(
            spark, versions, member="string", key="int", start_dt="date", end_dt="date"
        ),
        *("member", "day", "key"),
    )
    assert count_row_occurrences(result_df) == expected


@pytest.mark.parametrize("cycle_lengths", [[], [1, 2, 3], [4, 11]])
def test_subtree_totals_handles_deep_chains_and_cycles(spark, dice, cycle_lengths):
    node_ids = dice.sample(range(1000), 90)
    parents = {node_ids.pop(): None}
    for length in cycle_lengths:
        cycle = [node_ids.pop() for _ in range(length)]
        parents |= zip(cycle, cycle[1:] + cycle[:1], strict=True)
    for index, node in enumerate(node_ids):
        parents[node] = list(parents)[-1] if index > 50 else dice.choice(list(parents))

    descendant_depths = defaultdict(dict)
    for node in parents:
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        for depth, ancestor in enumerate(path):
            descendant_depths[ancestor][node] = depth
    nodes_df = create_df(spark, parents.items(), node="int", parent="int")
    result_df = subtree_totals(
        nodes_df.selectExpr("*", "1L AS size", "node AS value"), ["size", "value"]
    )
    assert count_row_occurrences(result_df) == Counter(
        (node, max(depths.values()), len(depths), sum(depths))
        for node, depths in descendant_depths.items()
    )


def test_connected_components_handles_long_path_and_random_edges(spark, dice):
    path = dice.sample(range(100, 140), 40)
    edges = [*zip(path, path[1:], strict=False), (7, 7)]
    edges += [(dice.randrange(60), dice.randrange(60)) for _ in range(40)]

    component_ids = {node: node for edge in edges for node in edge}
    for _ in component_ids:
        for node, neighbor in edges:
            component_ids[node] = component_ids[neighbor] = min(
                component_ids[node], component_ids[neighbor]
            )
    result_df = connected_components(create_df(spark, edges, node="int", other="int"))
    assert count_row_occurrences(result_df) == Counter(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
