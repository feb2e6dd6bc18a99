"""Recurring lines with variable fields, several templates in a leaf, and other scripts. All texts are made up for the test."""

from __future__ import annotations

from ledgerfold.llm import line_templates


def left(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_templates.drop_recurring_lines(rows).orderBy("doc_id").collect()]


def test_long_lines_with_a_few_changed_words_recur(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100)]
    changed = [*words]
    for i in (15, 45, 75):
        changed[i] = "other"
    assert left(spark, [" ".join(words), " ".join(changed)]) == [" ".join(words), ""]


def test_a_leaf_has_several_templates(spark):
    first, second = "all rights kept by ann in this town here now", "all rights kept under law of that far land too"
    texts = [first, first, first, second, second.replace("far", "near")]
    assert left(spark, texts) == [first, "", "", second, ""]


def test_tabs_and_scripts_without_spaces(spark):
    for line in ("本作品采用知识共享许可协议进行许可", "สงวนลิขสิทธิ์ตามกฎหมาย", "name\tprice\tsize\tcolour"):
        assert left(spark, [line, line + "\nown"]) == [line, "own"]


def test_a_short_text_beside_a_long_shared_one_stays(spark):
    shared = "this long passage stands in both documents " * 20
    rows = spark.createDataFrame([(1, shared), (2, shared + "\nmy own words"), (3, shared)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_templates.without_recurring_lines(rows).collect()} == {1: shared, 2: "my own words"}


def test_number_tables_stay_unless_they_are_equal(spark):
    first, second = "Prices of this year\n99 3 45 60\n1 2 3 4", "Prices of this year\n7 8 9 10\n1 2 3 4\ntotal of 5 6 7 8 9"
    third = "own words first\ntotal of 1 2 3 4 5"
    assert left(spark, [first, second, third]) == [first, "7 8 9 10\ntotal of 5 6 7 8 9", third]
    assert left(spark, ["page 3 of 9 printed on that day", "page 4 of 9 printed on that day\nown"]) == ["page 3 of 9 printed on that day", "own"]
