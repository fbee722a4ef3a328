"""All credentials here are made up for the tests."""

import re

from helpers import odd_documents
from orderstar.llm import secret_scan as s

ACCESS, SECRET = "AKIA" + "Q7" * 8, "abcDEF123/" * 4


def kinds(text, **scope):
    return [x[0] for x in s.find_secrets(text, **scope)]


def test_base_kinds():
    text = f"API_KEY = 'abc123def' PassWord:short {ACCESS} " + "0a" * 12 + " AKIASHORT"
    assert [(k, text[a:b]) for k, a, b in s.find_secrets(text)] == [
        ("assign", "API_KEY = 'abc123def"), ("access", ACCESS), ("hex", "0a" * 12)]


def test_a_failing_assignment_uses_up_its_text():
    assert kinds("secret=token:abcdef") == []
    assert kinds("token:abcdef") == ["assign"]
    assert kinds("ſecret=abcdef") == []  # a long s is not an s


def test_weak_parts_count_only_together():
    assert kinds(SECRET) == kinds("https://store.example.com/x") == []
    assert kinds(f"{ACCESS} {SECRET}") == ["access", "secret"]
    assert kinds(f"{ACCESS} https://store.example.com") == ["access"]
    assert kinds(f"https://store.example.com {SECRET} {ACCESS}") == ["endpoint", "secret", "access"]
    assert kinds(f"{ACCESS}{' ' * 301}{SECRET}") == ["access"]
    assert kinds(f"{ACCESS}{' ' * 300}{SECRET}") == ["access", "secret"]


def test_positions_count_code_points(spark):
    docs = spark.createDataFrame([(1, "\U0001F600 token=abcdefg")], "doc_id long, text string")
    assert s.scan_secrets(docs).first().spans[0].start == 2


def test_odd_documents(spark):
    docs = odd_documents(spark)
    assert s.scan_secrets(docs).where("size(spans) = 0").count() == docs.count()
    assert s.scan_secrets(docs.where("false")).count() == 0


def test_near_agrees_with_all_pairs():
    spans = [m.span() for m in re.finditer("a+", "aa b a bbbb aaa bb a" * 5)]
    others = [m.span() for m in re.finditer("bb+", "aa b a bbbb aaa bb a" * 5)]
    for scope in (-1, 0, 1, 3):
        assert s._near(spans, others, scope) == [
            x for x in spans if any(o[0] <= x[1] + scope and o[1] >= x[0] - scope for o in others)]
