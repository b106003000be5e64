"""Mapping: copy, default and rule actions, validation and rule checks."""

from __future__ import annotations

import pytest

from carryover.operators import mapping

MAP = "target_object string, target_field string, source_table string, transform_action string, source_column string, default_value string, rule_expression string"


def _mapping(spark, extra=()):
    rows = [
        ("Account", "AccountNumber", "src_c", "rule", None, None, "concat('C-', `contractor id`)"),
        ("Account", "Name", "src_c", "copy", "name", None, None),
        ("Account", "Type", "src_c", "default", None, "Contractor's", None),
        ("Account", "Industry", "src_c", None, "stale", "stale", None),  # unmapped, stale operand
        ("Account", "Site", "src_o", "copy", "site", None, None),
        ("Contact", "LastName", "src_c", None, None, None, None),
        *extra,
    ]
    return spark.createDataFrame(rows, MAP)


def test_apply_mapping_projects_every_row(spark):
    src = spark.createDataFrame([("073", "Acme"), ("12", None), ("12", None)], "`contractor id` string, name string")
    out = mapping.apply_mapping(src, _mapping(spark), "Account", "src_c")
    assert out.columns == ["AccountNumber", "Name", "Type", "source_table"]
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted(
        [("C-073", "Acme", "Contractor's", "src_c"), ("C-12", None, "Contractor's", "src_c"), ("C-12", None, "Contractor's", "src_c")],
        key=repr,
    )


def test_active_rules_pick_object_and_source(spark):
    got = [r["target_field"] for r in mapping.active_rules(_mapping(spark), "Account", "src_c").collect()]
    assert sorted(got) == ["AccountNumber", "Name", "Type"]


def test_validation_names_bad_rows(spark):
    mapping.validate_mapping(_mapping(spark))
    bad = _mapping(
        spark,
        extra=[
            ("Account", "Name", "src_c", "copy", "other", None, None),
            ("Account", "Phone", "src_c", "lookup", None, None, None),
            ("Account", "errors", "src_c", "default", None, "x", None),
        ],
    )
    problems = {r["target_field"]: r["problem"] for r in mapping.mapping_problems(bad).collect()}
    assert problems["Name"] == "field mapped twice"
    assert problems["Phone"] == "unknown action"
    assert problems["errors"] == "field named like a technical column"
    with pytest.raises(mapping.MappingError):
        mapping.validate_mapping(bad)


def test_rule_check_uses_only_the_analyzer(spark):
    m = _mapping(spark, extra=[("Account", "Phone", "src_c", "rule", None, None, "upper(no_such_column)"), ("Account", "Fax", "src_x", "rule", None, None, "1")])
    src = spark.createDataFrame([("073", "Acme")], "`contractor id` string, name string")
    got = {r["target_field"]: r["valid"] for r in mapping.check_rules(spark, m, {"src_c": src}).collect()}
    assert got == {"AccountNumber": True, "Phone": False, "Fax": False}


def test_copy_keeps_type_and_default_is_text_on_every_row(spark):
    src = spark.createDataFrame([(7, "a"), (None, None)], "employees int, `odd name` string")
    m = spark.createDataFrame(
        [
            ("Mine__c", "Employees__c", "src_m", "copy", "employees", None, None),
            ("Mine__c", "Label__c", "src_m", "copy", "odd name", None, None),
            ("Mine__c", "Source__c", "src_m", "default", None, "0", None),
            ("Mine__c", "Blank__c", "src_m", "default", None, None, None),
        ],
        MAP,
    )
    out = mapping.apply_mapping(src, m, "Mine__c", "src_m")
    types = dict(out.dtypes)
    assert types["Employees__c"] == "int" and types["Source__c"] == "string"
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([(7, "a", "0", "", "src_m"), (None, None, "0", "", "src_m")], key=repr)


def test_rule_sees_source_qualified_names(spark):
    src = spark.createDataFrame([("x", 2)], "code string, n int")
    m = spark.createDataFrame([("Account", "Code", "src_q", "rule", None, None, "concat(src_q.code, '-', n * 2)")], MAP)
    assert mapping.apply_mapping(src, m, "Account", "src_q").first()["Code"] == "x-4"


def test_an_exact_copy_of_a_mapping_row_is_one_rule(spark):
    copy = ("Account", "Name", "src_c", "copy", "name", None, None)
    m = _mapping(spark, extra=[copy])
    mapping.validate_mapping(m, copies=True)
    with pytest.raises(mapping.MappingError):
        mapping.validate_mapping(m)  # the control table itself must not repeat a rule
    src = spark.createDataFrame([("073", "Acme")], "`contractor id` string, name string")
    out = mapping.apply_mapping(src, m, "Account", "src_c")
    assert out.columns == ["AccountNumber", "Name", "Type", "source_table"]
