"""Linked objects: parents first, links by Id, nothing made twice."""

from __future__ import annotations

from carryover.plans import jobs, linked
from carryover.sources.targets import TableTarget
from carryover.workspace import Workspace


def _greatest(rows, key, order):
    """The greatest row of each key in plain Python, NULLs lowest."""
    best = {}
    for r in rows:
        rank = tuple((r[c] is not None, r[c] if r[c] is not None else "") for c in order)
        if key(r) not in best or rank > best[key(r)][0]:
            best[key(r)] = (rank, r)
    return {k: r for k, (_, r) in best.items()}


def test_links_equal_a_plain_python_version(spark, odd_tables):
    read = lambda name: jobs.read_table(spark, odd_tables, name).collect()
    held = {r.AccountNumber for r in read("tgt_account")}
    operators = {f"O-{r.operator_id}" for r in read("src_operators")}
    mines = _greatest(read("src_mines"), lambda r: r.mine_id, ["status_date", "operator_id"])
    addresses = {(r.mine_id, r.address_type) for r in read("src_addresses")}
    expected = {("Account", k, None, None, k not in held) for k in operators}
    for k, r in mines.items():
        operator = None if r.operator_id is None else f"O-{r.operator_id}"
        expected.add(("Mine__c", k, None, operator if operator in operators | held else None, True))
    expected |= {("Address", m, t, m if m in mines else None, True) for m, t in addresses}

    got = [tuple(r) for r in jobs.linked_migration(spark, odd_tables).collect()]
    assert len(got) == len(expected)
    assert set(got) == expected


def test_second_run_makes_only_what_is_new(spark, small_tables, tmp_path):
    ws = Workspace.create(spark, str(tmp_path))
    target = TableTarget(ws)
    target.seed("Account", jobs.read_table(spark, small_tables, "tgt_account"))
    sources = {s.source: jobs.read_table(spark, small_tables, s.source) for s in linked.MINE_REGISTER}
    rules = jobs._mapping(spark, small_tables)
    count = lambda: [target.read(s.obj).count() for s in linked.MINE_REGISTER]

    some = sources | {"src_mines": sources["src_mines"].where("mine_id not like '%7'")}
    linked.migrate_linked(ws, target, some, rules)
    before = count()
    done = linked.migrate_linked(ws, target, sources, rules)
    after = count()
    new = sources["src_mines"].where("mine_id like '%7'").select("mine_id").distinct().count()
    assert new > 0 and after == [before[0], before[1] + new, before[2]]
    assert done.where("created").count() == new
    assert linked.migrate_linked(ws, target, sources, rules).where("created").isEmpty()
    assert count() == after
