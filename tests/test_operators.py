"""Operators on small rows built here, including NULLs, ties, duplicates and cycles,
checked against brute-force Python versions."""

from __future__ import annotations

import hashlib
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.operators import aggregates, hierarchy, joins, ranking, sampling, sets
from tidewater.sinks import delimited, layout
from tidewater.sources import incremental


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_subtract_removes_every_copy_and_keeps_other_duplicates(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,), (None,)], "x string")
    right = spark.createDataFrame([("a",), (None,)], "x string")
    assert rows(sets.subtract_all_copies(left, right)) == [("b",), ("b",)]


def test_count_and_distinct(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], "k int, v string")
    assert rows(aggregates.count_and_distinct(df)) == [(5, 3)]
    empty = df.where("false")
    assert rows(aggregates.count_and_distinct(empty)) == [(0, 0)]


def test_min_max_sum_defaults_on_empty_input(spark):
    df = spark.createDataFrame([], "amt decimal(10,2)")
    assert rows(aggregates.min_max_sum(df)) == [(Decimal("0.00"), Decimal("1.00"), Decimal("0.00"))]


def test_threshold_sums_exclude_the_threshold(spark):
    df = spark.createDataFrame([(Decimal("20.00"),), (Decimal("30.00"),), (Decimal("30.01"),)], "amt decimal(10,2)")
    assert rows(aggregates.threshold_sums(df, [20, 30])) == [(Decimal("60.01"), Decimal("30.01"))]


@pytest.mark.parametrize(
    "sub,expected",
    [
        ([], [(1, 10), (2, None), (3, 30)]),
        ([(10,), (None,)], []),
        ([(10,)], [(3, 30)]),
    ],
)
def test_not_in_follows_sql_null_rules(spark, sub, expected):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id int, k int")
    s = spark.createDataFrame(sub, "k int")
    assert rows(joins.not_in(df, "k", s, "k")) == expected


def test_literal_map_lookup_modes(spark):
    df = spark.createDataFrame([("cash", 1), ("credit", 2), ("debit", 3)], "t string, id int")
    fees = {"credit": 2, "cash": 0}
    assert rows(joins.lookup_literal_map(df, "t", fees, "fee", "null").select("id", "fee")) == [(1, 0), (2, 2), (3, None)]
    assert rows(joins.lookup_literal_map(df, "t", fees, "fee", "drop").select("id")) == [(1,), (2,)]
    with pytest.raises(Exception):
        joins.lookup_literal_map(df, "t", fees, "fee", "error").collect()


def test_dimension_lookup_missing_key_fails_when_asked(spark):
    facts = spark.createDataFrame([(1,), (2,)], "k int")
    dim = spark.createDataFrame([(1, "x")], "k int, v string")
    assert rows(joins.lookup_dimension(facts, "k", dim, "k", ["v"], "null")) == [(1, "x"), (2, None)]
    with pytest.raises(Exception):
        joins.lookup_dimension(facts, "k", dim, "k", ["v"], "error").collect()


def _numbered(values):
    return sorted(range(len(values)), key=lambda i: values[i])


def test_global_positions_follow_the_order_across_partitions(spark):
    random.seed(7)
    data = [(i, random.choice([None, 1, 2, 2, 3, 5, 8])) for i in range(500)]
    df = spark.createDataFrame(data, "id int, v int").repartition(7)
    got = {r["id"]: r["p"] for r in ranking.global_positions(df, [F.col("v").desc_nulls_last(), F.col("id")], "p", 5).collect()}
    order = sorted(data, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    assert [got[i] for i, _ in order] == list(range(1, 501))


def test_group_ranks_and_tiles_match_brute_force(spark):
    random.seed(3)
    data = [(i, random.choice([None, 10, 20]), random.choice([None, 100, 200, 200, 300])) for i in range(300)]
    # One hot group holds most rows.
    data += [(1000 + i, 10, random.choice([100, 200])) for i in range(400)]
    df = spark.createDataFrame(data, "id int, g int, s int")
    ranked = ranking.rank_in_groups(df, ["g"], ["s"], [F.col("s").asc_nulls_first()], [F.col("id")], "r")
    dense = ranking.rank_in_groups(df, ["g"], ["s"], [F.col("s").asc_nulls_first()], [F.col("id")], "d", dense=True)
    tiles = ranking.ntile_in_groups(df, ["g"], [F.col("s").desc_nulls_last(), F.col("id")], 3, "t")
    r = {x["id"]: x["r"] for x in ranked.collect()}
    d = {x["id"]: x["d"] for x in dense.collect()}
    t = {x["id"]: x["t"] for x in tiles.collect()}
    groups = {}
    for i, g, s in data:
        groups.setdefault(g, []).append((i, s))

    def key(s):
        return -1 if s is None else s

    for members in groups.values():
        for i, s in members:
            assert r[i] == 1 + sum(1 for _, s2 in members if key(s2) < key(s))
            assert d[i] == 1 + len({key(s2) for _, s2 in members if key(s2) < key(s)})
        ordered = sorted(members, key=lambda m: (m[1] is None, -(m[1] or 0), m[0]))
        n = len(ordered)
        q, rem = divmod(n, 3)
        sizes = [q + 1 if b < rem else q for b in range(3)]
        expect, pos = [], 0
        for b, size in enumerate(sizes):
            expect += [b + 1] * size
        assert [t[i] for i, _ in ordered] == expect[:n]


def test_top_ranks_keep_ties_at_the_limit(spark):
    df = spark.createDataFrame([(1, 9), (2, 8), (3, 8), (4, 7), (5, None)], "id int, s int")
    got = rows(ranking.top_ranks(df, "s", True, 2, "rk").select("id", "rk"))
    assert got == [(1, 1), (2, 2), (3, 2)]
    all_rows = rows(ranking.top_ranks(df, "s", True, 10, "rk").select("id", "rk"))
    assert all_rows[-1] == (5, 5)


def test_latest_per_key_prefers_greatest_order(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, None), (2, 1, "c")], "k int, o int, v string")
    assert rows(ranking.latest_per_key(df, ["k"], ["o"])) == [(1, 7, None), (2, 1, "c")]


def test_merge_replaces_whole_rows_even_with_older_change(spark):
    base = spark.createDataFrame([(1, "old", 50), (2, "keep", 60)], "custid int, city string, upddt int")
    delta = spark.createDataFrame([(1, None, 10, 5), (1, "x", 10, 9), (3, "new", 1, 1)], "custid int, city string, upddt int, change_id int")
    got = rows(incremental.merge_by_key(base, delta, ["custid"], ["upddt", "change_id"]))
    assert got == [(1, "x", 10), (2, "keep", 60), (3, "new", 1)]


def test_chains_to_top_with_cycle(spark):
    # 1 <- 2 <- 3 ; 4 -> 5 -> 4 cycle ; 6 reports into the cycle ; 7 has an unknown manager
    edges = [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 4), (7, 99)]
    df = spark.createDataFrame(edges, "employee_id long, manager_id long")
    got = {r[0]: (r[1], r[2]) for r in hierarchy.chains_to_top(df).collect()}
    assert got[1] == (0, 1) and got[2] == (1, 1) and got[3] == (2, 1)
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)
    assert got[7] == (0, 7)


def test_team_sizes_match_reachability(spark):
    edges = [(1, None), (2, 1), (3, 2), (8, 2), (4, 5), (5, 4), (6, 4), (9, 6), (7, 99)]
    df = spark.createDataFrame(edges, "employee_id long, manager_id long")
    got = {r[0]: (r[1], r[2]) for r in hierarchy.team_sizes(df).collect()}
    parent = {e: m for e, m in edges}
    ids = set(parent)
    expect = {}
    for m in ids:
        direct = sum(1 for e in ids if parent[e] == m)
        if not direct:
            continue
        below = set()
        for e in ids:
            seen, cur = set(), parent[e]
            while cur in ids and cur not in seen:
                if cur == m:
                    below.add(e)
                    break
                seen.add(cur)
                cur = parent[cur]
        below.discard(m)
        expect[m] = (direct, len(below))
    assert got == expect


def test_sample_draws_follow_md5_rule(spark):
    df = spark.createDataFrame([(f"f{i % 3}", i) for i in range(50)], "src_file string, line_no long")
    got = {r["draw"]: (r["src_file"], r["line_no"]) for r in sampling.sample_with_replacement(
        df, "src_file", [F.col("line_no")], 12, 110, "draw").collect()}
    ordered = sorted((f"f{i % 3}", i) for i in range(50))
    for i in range(12):
        h = int(hashlib.md5(f"110:{i}".encode()).hexdigest()[:15], 16)
        assert got[i] == ordered[h % 50]


def test_delimited_round_trip_keeps_nulls_and_rejects_separators(spark, scratch_dir):
    # Made-up values for the test, with padding, tabs and separators.
    df = spark.createDataFrame(
        [(1, " a ", Decimal("1.50")), (2, None, None), (3, "", Decimal("0.00")), (4, "x~y", Decimal("2.00")), (5, "\tz", Decimal("3.10")),
         (6, "\\N", Decimal("4.00")), (7, "a\\\\n\\", Decimal("5.00"))],
        "id long, s string, amt decimal(10,2)",
    )
    good, bad = delimited.split_delimited_checked(df, "~", "\n")
    delimited.write_delimited(good, f"{scratch_dir}/d", sep="~", mode="overwrite")
    back = delimited.read_delimited(spark, f"{scratch_dir}/d", df.schema, sep="~")
    assert rows(back) == rows(good)
    assert rows(bad.select("id")) == [(4,)]


def test_csv_round_trip_with_commas_quotes_and_newlines(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, 'say "hi", then go'), (2, None), (3, ""), (4, "two\nlines\r\n"), (5, "  padded "),
         (6, "\\N"), (7, "C:\\new\\\\"), (8, "\\"), (9, '\\"'), (10, '"'), (11, "\\\n\\r")],
        "id long, s string",
    )
    delimited.write_csv(df, f"{scratch_dir}/c", mode="overwrite", compression="gzip")
    assert rows(delimited.read_csv(spark, f"{scratch_dir}/c", df.schema)) == rows(df)


@pytest.mark.parametrize("n,files", [(0, 2), (10_000, 2), (10_001, 3), (49_999, 3), (50_000, 6)])
def test_file_count_tiers(n, files):
    assert layout.files_for_row_count(n) == files


def test_versions_never_overwrite_what_is_read(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    layout.publish_version(df, scratch_dir)
    current = layout.read_current(spark, scratch_dir)
    layout.publish_version(current.where("k <> 2"), scratch_dir)
    assert rows(layout.read_current(spark, scratch_dir)) == [(1,)]


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_small_dimension_outer_join_matches_plain_join(spark, how):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], "k int, name string")
    facts = spark.createDataFrame(
        [(10, 1), (11, 1), (12, 1), (13, 2), (14, None), (15, 9)] + [(100 + i, 1) for i in range(50)], "id int, fk int"
    )
    got = joins.outer_join_small_dimension(dim, facts, "k", "fk", how)
    plain = dim.join(facts, dim["k"] == facts["fk"], how).select("k", "name", "id", "fk")
    assert rows(got.select("k", "name", "id", "fk")) == rows(plain)


def test_numbering_spreads_a_hot_group_over_partitions(spark):
    # A third of the rows share one group key; numbering within groups must not put
    # that whole group in one task.
    hot = [(i, 1, i % 7) for i in range(3000)]
    cold = [(10_000 + i, 2 + i % 50, i % 5) for i in range(6000)]
    df = spark.createDataFrame(hot + cold, "id int, g int, s int")
    order = [F.col("g").asc_nulls_first(), F.col("s").desc_nulls_last(), F.col("id")]
    ranged = df.repartitionByRange(8, *order)
    sizes = [r["n"] for r in ranged.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert max(sizes) < 0.25 * (len(hot) + len(cold))
    numbered = ranking.row_number_in_groups(df, ["g"], [F.col("s").desc_nulls_last(), F.col("id")], "rn")
    hot_numbers = sorted(r["rn"] for r in numbered.where("g = 1").select("rn").collect())
    assert hot_numbers == list(range(1, 3001))


def test_a_crowded_key_is_split_over_tasks(spark):
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 7 ELSE id END AS k")
    totals = rows.groupBy("k").agg(F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = joins.join_per_key(rows, totals, ["k"])
        tasks = [len(part) for part in joined.select("id").rdd.glom().collect()]
        found = {r["id"]: (r["k"], r["n"]) for r in joined.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert joined.columns == ["id", "k", "n"]
    assert found == {i: [(None, 1000), (7, 1000), (i, 1)][i % 3] for i in range(3000)}
    assert sum(tasks) == 3000 and max(tasks) < 400
    assert joins.join_per_key(rows.limit(0), totals, ["k"]).isEmpty()


def test_a_long_chain_of_command_takes_few_rounds(spark, monkeypatch):
    chain = spark.createDataFrame([(n, n - 1 if n else None) for n in range(41)], "employee_id long, manager_id long")
    steps, checkpoint = [], type(chain).checkpoint
    monkeypatch.setattr(type(chain), "checkpoint", lambda df, eager=True: steps.append(df) or checkpoint(df, eager))
    found = {r["employee_id"]: tuple(r)[1:] for r in hierarchy.team_sizes(chain).collect()}
    assert found == {n: (1, 40 - n) for n in range(40)}
    assert len(steps) <= 2 + 6
