"""Duplicate ranking, flagging and survivors against a brute-force version."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from carryover.plans import jobs
from carryover.functions import trigrams
from carryover.operators import duplicates as dup
from carryover.operators import staging
from carryover.operators.ranking import row_number_within

STAGING = "AccountNumber string, Name string, source_table string, id string, success boolean, errors array<string>"


def _staging_rows():
    rows = []
    # A hot name spread over many rows, some of which already have target ids.
    for i in range(300):
        rows.append((f"C-{i:04d}", "NOT PROVIDED", "src_contractors", f"001A{i:05d}" if i % 50 == 7 else None, None, None))
    rows += [
        ("C-1", "Acme", "src_contractors", None, None, None),
        ("C-0", "Acme", "src_contractors", None, None, ["Prior: kept"]),
        ("O-9", "Acme", "src_operators", "001B", None, None),
        ("C-2", "Acme ", "src_contractors", None, None, None),  # trailing blank: a different name
        ("C-3", unicodedata.normalize("NFD", "Café"), "src_contractors", None, None, None),
        ("C-4", "Café", "src_contractors", None, None, None),
        ("C-5", None, "src_contractors", None, None, None),
        ("C-6", None, "src_contractors", None, None, None),
        (None, "Solo", "src_contractors", None, None, None),
        (None, "Twin", "src_contractors", None, None, None),
        ("C-7", "Twin", "src_contractors", None, None, None),
    ]
    return rows


def _expected_ranks(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    out = {}
    for name, members in groups.items():
        ordered = sorted(
            members,
            key=lambda r: (r[3] is None, tuple(-ord(ch) for ch in (r[3] or "")), r[0] is None, r[0] or ""),
        )
        for i, r in enumerate(ordered, 1):
            out[(r[0], name, r[3])] = i
    return out


def test_rank_numbers_groups_in_survivor_order(spark):
    rows = _staging_rows()
    df = spark.createDataFrame(rows, STAGING)
    ranked = dup.rank_duplicates(df, "Name", "AccountNumber")
    got = {(r["AccountNumber"], r["Name"], r["id"]): r["dup_number"] for r in ranked.collect()}
    expected = _expected_ranks(rows)
    for k, v in expected.items():
        if k[1] is not None:
            assert got[k] == v, k
    assert len(got) == len(rows)


def test_row_numbers_stay_exact_when_one_group_spans_partitions(spark):
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, o int")
    out = row_number_within(df, ["g"], [F.col("o")], "rn", partitions=16)
    got = sorted((r["g"] or "", r["o"], r["rn"]) for r in out.collect())
    expected = sorted((g or "", o, o + 1) for g, o in rows)
    assert got == expected


def test_row_numbers_of_a_hot_null_group_and_two_part_groups(spark):
    rows = (
        [(None, "x", i) for i in range(3000)]
        + [("a", "x", i) for i in range(2000)]
        + [("a", None, i) for i in range(1500)]
        + [("b", "y", i) for i in range(4)]
    )
    df = spark.createDataFrame(rows, "g string, h string, o int")
    out = row_number_within(df, ["g", "h"], [F.col("o").isNull(), -F.col("o")], "rn", partitions=12)
    got = sorted(((r["g"] or "", r["h"] or "", r["o"]), r["rn"]) for r in out.collect())
    sizes = {}
    for g, h, _ in rows:
        sizes[(g, h)] = sizes.get((g, h), 0) + 1
    # Descending o within each (g, h), so the greatest o is numbered 1.
    expected = sorted(((g or "", h or "", o), sizes[(g, h)] - o) for g, h, o in rows)
    assert got == expected
    assert out.columns == ["g", "h", "o", "rn"]


def test_flag_keeps_every_row_and_earlier_errors(spark):
    rows = _staging_rows()
    df = spark.createDataFrame(rows, STAGING)
    flagged = dup.flag_duplicates(df, "Name", "AccountNumber")
    assert flagged.columns == df.columns
    assert flagged.count() == len(rows)
    ranks = _expected_ranks(rows)
    for r in flagged.collect():
        rank = ranks[(r["AccountNumber"], r["Name"], r["id"])]
        original = next(x for x in rows if (x[0], x[1], x[3]) == (r["AccountNumber"], r["Name"], r["id"]))
        if r["Name"] is not None and rank > 1:
            assert r["errors"] == [str(rank)]
        else:
            assert r["errors"] == original[5]


def test_survivor_is_the_target_row_then_smallest_key(spark):
    df = spark.createDataFrame(_staging_rows(), STAGING)
    got = {r["Name"]: (r["group_size"], r["AccountNumber"], r["id"]) for r in dup.duplicate_survivors(df).collect()}
    assert got["Acme"] == (3, "O-9", "001B")
    assert got["Twin"] == (2, "C-7", None)
    assert got["NOT PROVIDED"] == (300, "C-0257", "001A00257")
    assert None not in got and "Solo" not in got and "Café" not in got


def test_groups_match_exact_names_only(spark):
    df = spark.createDataFrame(_staging_rows(), STAGING)
    got = {r["Name"]: r["dup_count"] for r in dup.duplicate_groups(df).collect()}
    assert got == {"NOT PROVIDED": 300, "Acme": 3, "Twin": 2}


def test_normalized_groups_fold_form_case_and_blanks(spark):
    names = [
        ("Café  Royal", "src_contractors"),
        (unicodedata.normalize("NFD", "café royal"), "src_operators"),
        (" CAFÉ ROYAL ", "src_contractors"),
        ("Lone", "src_contractors"),
        (None, "src_contractors"),
        (None, "src_operators"),
    ]
    df = spark.createDataFrame(names, "name string, source string")
    got = [r.asDict() for r in dup.normalized_duplicate_groups(df).collect()]
    assert got == [{"norm_name": "café royal", "name_rows": 3, "spellings": 3, "sources": 2}]


def _jaccard(a, b):
    ga = {a[i : i + 3] for i in range(len(a) - 2)}
    gb = {b[i : i + 3] for i in range(len(b) - 2)}
    if not ga or not gb:
        return 0.0
    return len(ga & gb) / len(ga | gb)


def test_similar_pairs_equal_brute_force(spark):
    base = ["acme mining company", "acme mining compan", "acme mining co", "blue ridge coal", "blue ridge coal llc",
            "blue ridge coals", "zz", "ab", "abc", "abd", "ridge blue coal", "acme mining company inc",
            "northern minerals", "northern mineral", "nothern minerals", "aaaaaaa", "aaaaaaaa"]
    names = base + base[:5] + [None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for t in (0.5, 0.8):
        got = {(r["name_a"], r["name_b"]): r["similarity"] for r in dup.similar_name_pairs(df, t, exact=True).collect()}
        distinct = sorted(set(base))
        expected = {}
        for i, a in enumerate(distinct):
            for b in distinct[i + 1 :]:
                s = _jaccard(a, b)
                if s >= t:
                    expected[(a, b)] = s
        assert set(got) == set(expected)
        for k, v in expected.items():
            assert abs(got[k] - v) < 1e-12


def _variant_names():
    """Names from a small vocabulary with suffix variants and typos, like real registers."""
    firsts = ["cedar", "lunden", "granite", "obsidian", "verity", "zephyr", "umber", "drayton"]
    trades = ["welding", "hauling", "blasting", "rigging", "crushing services"]
    suffixes = ["inc", "inc.", "llc", "l.l.c.", "ltd", "& sons", ""]
    out = []
    for i, f in enumerate(firsts):
        for j, t in enumerate(trades):
            for k, s in enumerate(suffixes):
                name = f"{f} {t} {s}".strip()
                out.append(name)
                if (i + j + k) % 3 == 0:
                    out.append(name.replace("a", "e", 1))
    return out


def test_minhash_pairs_are_exact_and_nearly_complete(spark):
    names = _variant_names()
    df = spark.createDataFrame([(n,) for n in names + names[:40] + [None, "ab"]], "name string")
    distinct = sorted(set(names))
    expected = {}
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            s = _jaccard(a, b)
            if s >= 0.8:
                expected[(a, b)] = s
    rows = dup.similar_name_pairs(df, 0.8).collect()
    got = {(r["name_a"], r["name_b"]): r["similarity"] for r in rows}
    assert len(got) == len(rows)
    assert len(expected) > 100
    for pair, sim in got.items():
        assert abs(expected[pair] - sim) < 1e-12
    assert len(got) >= 0.95 * len(expected)


def test_lsh_shape_reaches_the_recall_at_the_threshold():
    for t in (0.5, 0.7, 0.8, 0.9):
        rows, bands = dup.lsh_shape(t, 0.99)
        assert 1 - (1 - t**rows) ** bands >= 0.99


def test_repeated_rows_count_exact_copies_with_nulls_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", 1), ("b", 2), ("b", 2), ("b", 2)], "k string, v int")
    r = dup.repeated_rows(df, "t").collect()[0].asDict()
    assert r == {"table_name": "t", "row_count": 6, "distinct_rows": 3, "repeated_rows": 3}


def test_a_group_of_equal_rows_is_spread_and_ranked_once(spark):
    rows = [("same", "K", None, "s", None, None)] * 4000 + [("other", "K", None, "s", None, ["old"])]
    stg = spark.createDataFrame(rows, "Name string, AccountNumber string, id string, source_table string, success boolean, errors array<string>")
    flagged = dup.flag_duplicates(stg).collect()
    ranks = sorted(int(r.errors[0]) for r in flagged if r.Name == "same" and r.errors)
    assert ranks == list(range(2, 4001))
    assert [r.errors for r in flagged if r.Name == "other"] == [["old"]]
    ranked = dup.rank_duplicates(stg)
    assert ranked.select(F.spark_partition_id()).distinct().count() > 1


def test_each_group_keeps_one_row_when_a_second_source_is_staged(spark, odd_tables):
    stg = jobs.stage_all_sources(spark, odd_tables)
    free = F.count(F.when(F.col("errors").isNull(), 1))
    groups = stg.where("Name IS NOT NULL").groupBy("Name").agg(F.count("*").alias("n"), free.alias("free")).where("n > 1")
    assert groups.count() > 1000 and groups.where("free != 1").count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_similar_name_index_is_never_broadcast(spark):
    """The index holds dozens of rows per name, whatever size Spark estimates from the names."""
    names = spark.createDataFrame([(f"company {i}",) for i in range(20)], "name string")
    sets = names.select("name", trigrams(F.col("name")).alias("grams"))
    plan = _plan(dup._minhash_candidates(sets, 0.8, 0.99))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_company_names_are_never_broadcast(spark, monkeypatch):
    plans, components = [], dup.components
    monkeypatch.setattr(dup, "components", lambda links: plans.append(_plan(links)) or components(links))
    names = spark.createDataFrame([(f"long company name {i}", "a") for i in range(20)], "name string, source string")
    assert dup.company_clusters(names).count() == 20
    assert plans and "Broadcast" not in plans[0]


@pytest.mark.parametrize("large", [2, 1000])
def test_ids_and_flags_found_together_equal_those_found_one_after_the_other(spark, large):
    # Made-up rows: names and keys that repeat or are missing, earlier ids and errors, and exact copies.
    rows = spark.range(400).selectExpr(
        "if(id % 11 = 0, null, concat('K', id % 90)) AS AccountNumber",
        "if(id % 7 = 0, null, if(id % 3 = 0, 'Hot', concat('N', id % 50))) AS Name",
        "id % 2 AS Size",
        "'src' AS source_table",
        "if(id % 13 = 0, concat('old', id % 90), null) AS id",
        "cast(null AS boolean) AS success",
        "if(id % 5 = 0, array('Earlier: kept'), null) AS errors",
    )
    target = spark.range(60).selectExpr("if(id = 5, null, concat('K', id % 40)) AS AccountNumber", "concat('T', 100 + id) AS Id")
    rows, key = rows.unionByName(rows.limit(50)).localCheckpoint(), "AccountNumber"
    found = staging.match_and_flag(rows, target, key, large=large)
    expected = dup.flag_duplicates(staging.match_ids(rows, target, key))
    assert found.columns == expected.columns
    # Which of the rows tied on id and key gets which rank is open, but not the ranks that they share.
    for columns in (["AccountNumber", "Name", "Size", "source_table", "id", "success"], ["AccountNumber", "Name", "id", "errors"]):
        a, b = found.select(*columns), expected.select(*columns)
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_a_staged_row_is_shuffled_once(spark, capsys):
    rows = spark.range(40).selectExpr(
        "concat('K', id) AS AccountNumber", "concat('N', id % 9) AS Name", "uuid() AS Payload", "'s' AS source_table"
    )
    rows = staging.with_load_state(rows).localCheckpoint()
    target = spark.createDataFrame([("K1", "T1")], "AccountNumber string, Id string")
    staging.match_and_flag(rows, target, "AccountNumber").explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    # Once for the rows with a name and once for those without.
    assert sum(") Exchange" in n and "Payload" in n for n in nodes) == 2
