"""Fields of raw files, worked out by hand on small files made up for the test."""

from __future__ import annotations

import json
import os

from storelens.operators.raw_fields import file_fields
from storelens.plans.raw_field_audit import store_item_field_changes


def _write(folder: str, files: dict[str, object]) -> str:
    os.makedirs(folder)
    for name, content in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(content if isinstance(content, str) else json.dumps({"response": {"store_items": content}}))
    return folder


def test_fields_of_nested_items(spark, scratch_dir):
    folder = _write(f"{scratch_dir}/items", {
        "1.json": [{"appid": 1, "tags": [{"tagid": 5}, {"tagid": None}], "info": {"price": 1.5, "by": []}}, {"appid": "two", "info": None}],
        "2.json": [], "3.json": '{"response": {"store_items": [{"app', "4.json": '{"response": {}}'})
    rows = {(r["file_name"], r["path"]): r["kinds"] for r in file_fields(spark, folder, "store_items").collect()}
    assert rows == {
        ("1.json", ""): [], ("1.json", "appid"): ["NUMBER", "STRING"], ("1.json", "tags"): ["ARRAY"], ("1.json", "tags[]"): ["OBJECT"],
        ("1.json", "tags[].tagid"): ["NUMBER"], ("1.json", "info"): ["OBJECT"], ("1.json", "info.price"): ["NUMBER"],
        ("1.json", "info.by"): ["ARRAY"], ("2.json", ""): [], ("3.json", None): [], ("4.json", None): []}


def test_changes_against_known_files(spark, scratch_dir):
    known = _write(f"{scratch_dir}/known", {
        "1.json": [{"appid": 1, "name": "a", "free": None, "price": 3}], "2.json": [{"appid": 2, "name": "b", "free": None}], "3.json": []})
    landed = _write(f"{scratch_dir}/landed", {
        "4.json": [{"appid": 4, "name": "d", "free": True, "price": 2.5}], "5.json": [{"appid": "5", "free": None, "size": {"mb": 1}}],
        "6.json": [], "7.json": "not JSON"})
    changes = {(r["file_name"], r["path"], r["change"]) for r in store_item_field_changes(spark, known, landed).collect()}
    assert changes == {("5.json", "appid", "retyped"), ("5.json", "name", "missing"), ("5.json", "size", "added"),
                       ("5.json", "size.mb", "added"), ("7.json", None, "unreadable")}
    assert store_item_field_changes(spark, known, known).count() == 0
